"""Input table schemas and the accepted source headers for each flight field."""

# The nine flight fields in column order, each mapped to its accepted headers in priority order.
FLIGHT_HEADERS = {
    "fl_date": ("FL_DATE", "FLIGHTDATE"),
    "op_unique_carrier": (
        "OP_UNIQUE_CARRIER",
        "REPORTING_AIRLINE",
        "IATA_CODE_REPORTING_AIRLINE",
        "MKT_UNIQUE_CARRIER",
        "MARKETING_AIRLINE_NETWORK",
        "IATA_CODE_MARKETING_AIRLINE",
        "OPERATING_AIRLINE",
    ),
    "tail_num": ("TAIL_NUM", "TAIL_NUMBER"),
    "origin": ("ORIGIN",),
    "dest": ("DEST",),
    "dep_time": ("DEP_TIME", "WHEELS_OFF", "DEPTIME"),
    "crs_dep_time": ("CRS_DEP_TIME", "CRSDEPTIME"),
    "dep_delay": ("DEP_DELAY", "DEPDELAY"),
    "arr_delay": ("ARR_DELAY", "ARRDELAY"),
}
FLIGHT_FIELDS = tuple(FLIGHT_HEADERS)

# Measurement fields of a station file line, in the order they appear after year, month, day and hour.
WEATHER_MEASURES = (
    "temp_c_tenths",
    "dewpt_c_tenths",
    "slp_hpa_tenths",
    "wind_dir_deg",
    "wind_ms_tenths",
    "sky_cover_code",
    "precip_1hr_mm_tenths",
    "precip_6hr_mm_tenths",
)

TABLE_SCHEMAS = {
    "flight_logs": (
        "row_ord bigint, fl_date string, op_unique_carrier string, tail_num string, origin string, dest string, "
        "dep_time int, crs_dep_time int, dep_delay double, arr_delay double, loaded_at timestamp"
    ),
    "flight_archives": (
        "archive_name string, dataset string, data_year int, data_month int, volume_id bigint, zip_bytes binary"
    ),
    "weather_lines": "file_name string, line_no bigint, line_text string",
    "station_history": (
        "row_ord bigint, usaf string, wban string, station_name string, ctry string, state_code string, "
        "icao string, lat string, lon string, elev_m string, begin_date string, end_date string"
    ),
    "airport_codes": (
        "ident string, airport_type string, airport_name string, municipality string, iso_country string, "
        "iata_code string, coordinates string"
    ),
    "airport_zones": "iata_code string, zone_name string",
    "registry_national": "row_ord bigint, n_number string, mfr_mdl_code string, mfr_name string, listed_on date",
    "registry_global": (
        "row_ord bigint, registration string, manufacturericao string, model string, typecode string, "
        "notes string, listed_on date"
    ),
    "airport_requests": (
        "request_id bigint, data_year int, data_month int, airport_text string, pick int, "
        "near_lat double, near_lon double"
    ),
    "flight_feed": (
        "message_id bigint, flight_id bigint, flight_status string, event_time timestamp, sent_at timestamp, "
        "carrier string, tail_num string, origin string, dest string, sched_dep timestamp, "
        "dep_delay double, arr_delay double, remarks string"
    ),
    "weather_feed": (
        "message_id bigint, station_key string, observed_at timestamp, sent_at timestamp, "
        "temp_c_tenths int, wind_ms_tenths int, sky_cover_code int, precip_1hr_mm_tenths int"
    ),
}
