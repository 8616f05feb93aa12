"""Small input tables with a high share of edge cases. All data is synthetic and generated from a seed."""

import random
from datetime import date, datetime, timedelta

from tests.helpers import utc, write_tables

# AAA and SHR share a station, NOF's station has no file, and NOS has no station.
STATIONS = {
    "AAA": (1, 1),
    "SHR": (1, 1),
    "BBB": (722950, 23174),
    "CCC": (3, 3),
    "DDD": (4, 4),
    "EEE": (5, 5),
    "NOF": (6, 6),
}
AIRPORTS = ["AAA"] * 5 + [*STATIONS, "NOS", "aaa", "", None]
TAILS = [
    "N1",
    "N1",
    "N1",
    " n1\t",
    "\N{NO-BREAK SPACE}N2",
    "N3",
    "3",
    "N4",
    "4",
    "N5",
    "N",
    "",
    "  ",
    None,
]
TOWNS = [
    "New York",
    "new york",
    "York New",
    "Newark",
    " Newark ",
    "São Tomé",
    "Sao Tome",
    "Bri",
    "a",
    "  ",
    "",
    None,
]
# Dates around the year boundary, plus the US daylight saving time transitions.
DAYS = [date(2023, 12, 27) + timedelta(days) for days in range(10)] + [
    date(2023, 11, 5),
    date(2024, 3, 10),
]
DELAYS = [None, -12.0, 0.0, 5.5, 30.0, 30.5, 31.0, 95.0, 1400.0]
WINDS = [-9999, 0, 30, 31, 50, 78, 128, 129, 154, 155]
SKIES = [-9999, 0, 0, 2, 4, 4, 6, 7, 8, 9]
PRECIPITATIONS = [-9999, -1, 0, 0, 0, 0, 0, 0, 0, 1, 10, 26]


def write_edge_case_tables(data_dir, seed=0):
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        flight_logs=_generate_flight_logs(rng),
        flight_archives=_generate_archives(),
        weather_lines=_generate_weather_lines(rng),
        station_history=_generate_station_history(rng),
        airport_codes=_generate_airport_codes(rng),
        airport_zones=[
            ("AAA", "America/New_York"),
            ("BBB", "Asia/Kolkata"),
            ("CCC", "+01:00"),
            ("DDD", None),
            ("SHR", "UTC"),
        ],
        registry_national=[
            (row_ord, *_generate_aircraft(rng, 2), _random_listing_date(rng))
            for row_ord in rng.sample(range(99), 8)
        ],
        registry_global=[
            (row_ord, *_generate_aircraft(rng, 3), None, _random_listing_date(rng))
            for row_ord in rng.sample(range(99), 30)
        ],
        airport_requests=_generate_requests(rng),
        flight_feed=_with_redeliveries(rng, _generate_flight_messages(rng)),
        weather_feed=_with_redeliveries(rng, _generate_weather_reports(rng)),
    )


def _generate_flight_logs(rng):
    records = []
    for _ in range(1500):
        day = rng.choice(DAYS)
        valid_dates = [
            f"{day}",
            f" {day} ",
            f"{day.month}/{day.day}/{day.year} 12:00:00 AM",
            f"{day:%m/%d/%Y} 1:02:03 pm",
        ]
        invalid_dates = [
            None,
            "",
            "unknown",
            "2023-02-30",
            "2023-12-1",
            f"{day}T00:00",
            f"{day}\n",
            "13/1/2023 12:00:00 AM",
        ]
        valid_time = rng.randrange(24) * 100 + rng.choice([0, 30, 59])
        edge_case_time = rng.choice([None, -5, 130, 230, 960, 2400, 2401, 2**31 - 1])
        records.append(
            (
                rng.choice(
                    valid_dates
                    if rng.random() < 0.93
                    else [*invalid_dates, "2024-05-31", "1969-12-31"]
                ),
                rng.choice(["Q0", "Q0", "X1", "Z9", "", None]),
                rng.choice(TAILS),
                rng.choice(AIRPORTS),
                rng.choice(AIRPORTS),
                rng.choice([None, valid_time]),
                valid_time if rng.random() < 0.8 else edge_case_time,
                rng.choice(DELAYS),
                rng.choice(DELAYS),
            )
        )
    records += (
        rng.sample(records, 60)
        + [records[0]] * 40
        + [(*record[:-1], 77.0) for record in records[:30]]
    )
    rng.shuffle(records)
    load_times = [
        utc("2023-12-31 23:59:59"),
        utc("2024-01-01 00:00"),
        utc("2024-01-20 06:00"),
        utc("2024-04-01 06:00"),
    ]
    return [
        (i * 3 - 50, *record, rng.choice(load_times))
        for i, record in enumerate(records)
    ]


def _generate_archives():
    archives = [
        ("reporting", 1, b"r"),
        ("marketing", 1, b"mm"),
        ("reporting", 2, b""),
        ("marketing", 2, b"mm"),
        ("other", 3, b"o"),
    ]
    return [
        (f"{dataset}_{volume}.zip", dataset, 2023, 12, volume, content)
        for dataset, volume, content in archives
    ]


def _generate_aircraft(rng, num_fields):
    registered_tails = [tail for tail in TAILS if tail not in ("3", "N4", "N5")]
    return rng.choice(registered_tails), *(
        rng.choice(["ORSKELL", " Orskell ", "VELTRANO", "UNKNOWN", "", None])
        for _ in range(num_fields)
    )


def _random_listing_date(rng):
    return rng.choice([None, date(2023, 12, 31), date(2024, 1, 1)])


def _generate_weather_lines(rng):
    lines_by_file = {
        "readme.txt": ["2023 12 30 01"],
        "000003-00003-2022.gz": ["2023 12 30 01"],
        "000001-00001-1969.gz": ["1969 12 31 23"],
    }
    for usaf, wban in sorted({*STATIONS.values(), (7, 7)} - {STATIONS["NOF"]}):
        for day in DAYS[: 9 if usaf == 4 else None]:
            lines = lines_by_file.setdefault(f"{usaf:06d}-{wban:05d}-{day.year}.gz", [])
            for hour in range(24):
                # Station 5 reports one continuous storm that spans several time buckets.
                for _ in range(
                    1 if usaf == 5 else rng.choice([0, 1, 1, 1, 1, 1, 2, 3])
                ):
                    sky_cover = 8 if usaf == 5 else rng.choice(SKIES)
                    measurements = [
                        rng.choice([-9999, -31, 104]),
                        1,
                        10132,
                        270,
                        rng.choice(WINDS),
                        sky_cover,
                        rng.choice(PRECIPITATIONS),
                        5,
                    ]
                    line = f"{day:%Y %m %d} {hour:02d}" + "".join(
                        f"{value:6d}" for value in measurements
                    )
                    lines.append(
                        line
                        if usaf == 5 or rng.random() < 0.85
                        else _corrupt_line(rng, line)
                    )
    return [
        (file_name, line_number, line)
        for file_name, lines in lines_by_file.items()
        for line_number, line in enumerate(rng.sample(lines, len(lines)), 1)
    ]


def _corrupt_line(rng, line):
    return rng.choice(
        [
            "\t".join(line.split()),
            f"  {line}\t",
            line[:13],
            line[:43],
            line[:10],
            "",
            f"{line} {line}",
            f"{line}\r",
            f"{line[:-2]}+5",
            f"{line[:-3]}\f 5",
            f"{line[:-3]}1 5",
            f"{line[:-6]}      ",
            f"{line[:-6]}123456",
            f"{line[:-1]}1234567890",
            f"{line[:5]}02 30{line[10:]}",
            f"{line[:11]}24{line[13:]}",
            f"0{line}",
        ]
    )


def _generate_station_history(rng):
    def make_row(usaf, wban, icao, ctry="US"):
        period = rng.choice(
            [
                ("20000101", "20231229"),
                ("20231230", None),
                ("2023", "20240230"),
                ("20240102", "20240104"),
            ]
        )
        coords = (f"{rng.uniform(39, 41):+07.3f}", f"{rng.uniform(-101, -99):+08.3f}")
        return (
            usaf,
            wban,
            None,
            ctry,
            None,
            icao,
            *(("north", None) if icao == "KCCC" else coords),
            None,
            *period,
        )

    superseded = [make_row("000007", "00007", f"K{airport}") for airport in STATIONS]
    current = [
        make_row(f"{usaf:06d}", f"{wban:05d}", f"K{airport}")
        for airport, (usaf, wban) in STATIONS.items()
    ]
    invalid_ids = [
        ("999999", "1"),
        ("1", "99999"),
        ("A1", "1"),
        (" 1", "1"),
        ("1\n", "1"),
        ("1234567890", "1"),
        (None, "1"),
    ]
    rejected = [make_row(*pair, "KBBB") for pair in invalid_ids] + [
        make_row("9", "9", "KNOS", "CA"),
        make_row("9", "9", "kNOS"),
        make_row("9", "9", None),
    ]
    return [(i, *fields) for i, fields in enumerate(superseded + current + rejected)]


def _generate_airport_codes(rng):
    rows = [("A1", "heliport", "Among the stations", None, "US", "NOS", "-100, 40")]
    for i in range(120):
        coords = f"{rng.uniform(-180, 180):.4f}, {rng.uniform(-90, 90):.4f}"
        edge_case_coords = rng.choice(
            [
                None,
                "40.0",
                "a, b",
                "1, 2, 3",
                "NaN, 1",
                "1d, 2",
                "1e999, 2",
                f" {coords.replace(' ', '')} ",
            ]
        )
        airport_type = rng.choice(
            [
                "large_airport",
                "medium_airport",
                "medium_airport",
                "Large_Airport",
                "heliport",
                None,
            ]
        )
        iata_code = rng.choice([*STATIONS, "NOS", "ZZZ", None])
        rows.append(
            (
                f"I{i}",
                airport_type,
                f"Field {i}",
                rng.choice(TOWNS),
                "US",
                iata_code,
                coords if i % 4 else edge_case_coords,
            )
        )
    return rows


def _generate_requests(rng):
    search_terms = [
        *TOWNS,
        "aaa",
        " kbbb\t",
        "EGLL",
        "shr",
        "éèê",
        "york",
        "new  yrok",
        "tomé",
        "空港の町です",
        "??",
        "newark " * 12,
    ]
    months = [
        (2023, 12),
        (2023, 12),
        (2024, 1),
        (2024, 5),
        (2022, 1),
        (2023, 13),
        (99, 1),
        (None, 1),
        (2023, None),
    ]
    coords = [
        (None, None),
        (40.7, -73.9),
        (-33.0, 179.9),
        (float("nan"), 0.0),
        (1.0, None),
    ]
    selections = [None, None, 0, 1, 2, 5, 6, -1]
    return [
        (
            request_id,
            *rng.choice(months),
            rng.choice(search_terms),
            rng.choice(selections),
            *rng.choice(coords),
        )
        for request_id in range(200)
    ]


def _random_event_and_sent_times(rng):
    """Return event and sent times aligned to ten-minute intervals, so they often fall exactly on a boundary."""
    event_time = utc("2023-12-31 06:00") + timedelta(minutes=10 * rng.randrange(220))
    sent_time = event_time + timedelta(
        minutes=rng.choice([0, 0, 10, 10, 60, 120, 130, 3000])
    )
    invalid_time = rng.choice(
        [
            None,
            event_time + timedelta(days=4000),
            datetime.fromtimestamp(-1800, event_time.tzinfo),
        ]
    )
    return event_time if rng.random() < 0.96 else invalid_time, sent_time


def _generate_flight_messages(rng):
    statuses = [
        "scheduled",
        "delayed",
        "departed",
        "departed",
        " Departed\t",
        "arrived",
        "cancelled",
        "diverted",
        "TEST",
        None,
    ]
    return [
        (
            rng.choice([None, *range(-3, 160)]),
            rng.choice(statuses),
            *_random_event_and_sent_times(rng),
            rng.choice(["Q0", None]),
            rng.choice(TAILS),
            rng.choice(AIRPORTS),
            rng.choice(AIRPORTS),
            _random_event_and_sent_times(rng)[0],
            rng.choice(DELAYS),
            rng.choice(DELAYS),
            None,
        )
        for _ in range(700)
    ]


def _generate_weather_reports(rng):
    station_keys = [f"{usaf:06d}-{wban:05d}" for usaf, wban in STATIONS.values()] + [
        "1-1",
        None,
    ]
    return [
        (
            rng.choice(station_keys),
            *_random_event_and_sent_times(rng),
            50,
            *(rng.choice([*values, None]) for values in (WINDS, SKIES, PRECIPITATIONS)),
        )
        for _ in range(500)
    ]


def _with_redeliveries(rng, messages):
    messages_with_ids = [
        (message_id, *message) for message_id, message in enumerate(messages)
    ]
    deliveries = messages_with_ids + rng.choices(
        messages_with_ids, k=len(messages_with_ids) // 5
    )
    return rng.sample(deliveries, len(deliveries))
