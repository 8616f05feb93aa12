"""Raw input files for one month, with synthetic flights and weather covering the boundary values of every rule."""

import gzip

from tests.helpers import make_zip

STATIONS = """\
"USAF","WBAN","STATION NAME","CTRY","ICAO"
999999,94789,,US,KJFK
744860,94789,,US,KJFK
722190,13874,,US,KATL
722190,99999,,US,KATL
722951,23174,,US,KLAX
722950,23174,,US,KLAX
722590,03927,,US,KDFW
A00002,53928,,US,KLBX
702730,26451,,US,PANC
716240,12345,,CA,KXXX
720001,12346,,US,
"""
WEATHER = {
    "744860-94789-2023.gz": """\
2023 11 30 23    50    10 10132   270   200     8     5 -9999
2023 12 01 08    50    10 10132   270   154     7     0 -9999
2023 12 01 09    50    10 10132   270   155     0     0 -9999
2023 12 01 10    50    10 10132   270    30     0    -1     5
2023 12 01 11 -9999 -9999 -9999 -9999 -9999 -9999 -9999 -9999
2023 12 01 12    50    10 10132 -9999 -9999 -9999     1 -9999
""",
    "722950-23174-2023.gz": """\
2023 12 01 08   150    90 10150   250    10     8     0 -9999

2023 12 01 10   150    90 10150   250    31     0     0 -9999
2023 12 32 10   150    90 10150   250    31     0     0 -9999
""",
    "722190-13874-2023.gz": "2023 12 01 09   100    40 10180   180    20     0     0 -9999\nend of file\n",
}
FLIGHTS = """\
FlightDate,Reporting_Airline,Tail_Number,Origin,Dest,DepTime,CRSDepTime,DepDelay,ArrDelay
2023-12-01,AA,N101AA,JFK,ATL,0905,0859,6,30
2023-12-01,AA," n101aa ",JFK,ATL,0935,0900,35,31
2023-12-01,DL,N202DL,JFK,LAX,0830,0830,0,-5
2023-12-01,DL,N303DL,LAX,JFK,1100,1015,45,45
2023-12-01,UA,,JFK,DFW,,1200,,
2023-12-01,UA,N999UA,JFK,ANC,1100,1100,0,0
2023-12-01,AA,N101AA,JFK,LAX,2400,2400,0,10
2023-12-01,AA,N101AA,JFK,LAX,0900,,0,60
"""
NATIONAL_REGISTER = (
    "MFR NAME,N-NUMBER,MFR MDL CODE\nBOEING,N101AA,1384001\nCESSNA,999UA,2072701\n"
)
GLOBAL_REGISTER = """\
registration,manufacturericao,model,typecode,notes
n101aa ,AIRBUS,A321-231,A321,"a comma, and ""quotes""!"
N202DL,BOEING,737-932ER,B739,
N202DL,EMBRAER,ERJ 170,E170,
N303DL,N/A,757-232,B752,
,CESSNA,172,C172,
"""
AIRPORTS = """\
 Type,IATA_Code ,name,municipality,iso_country,coordinates
large_airport,JFK,Kennedy,New York,US,"-73.7789, 40.6398"
large_airport,LGA,LaGuardia,New York,US,"-73.8726, 40.7772"
large_airport,EWR,Liberty,Newark,US,"-74.1687, 40.6925"
large_airport,LAX,Los Angeles Intl,Los Angeles,US,"-118.4081, 33.9425"
medium_airport,NUL,No Town,,US,"-100.0, 40.0"
small_airport,SML,Too Small,New York,US,"-73.0, 40.0"
medium_airport,,No Code,New York,US,"-73.0, 40.0"
medium_airport,BAD,No Comma,New York,US,40.0
"""


def write_raw_month(raw_dir, weather_files=WEATHER):
    """Write the month's raw input files, omitting the national aircraft registry."""
    for name in ("flight_archives", "weather_lines/2023"):
        (raw_dir / name).mkdir(parents=True)
    (raw_dir / "flight_archives/reporting_2023_12.zip").write_bytes(
        make_zip({"flights.csv": FLIGHTS})
    )
    for name, text in weather_files.items():
        (raw_dir / "weather_lines/2023" / name).write_bytes(
            gzip.compress(text.encode())
        )
    (raw_dir / "station_history.csv").write_text(STATIONS)
    (raw_dir / "registry_global.csv").write_text(GLOBAL_REGISTER)
    (raw_dir / "airport_codes.csv").write_text(AIRPORTS)
    (raw_dir / "airport_zones.csv").write_text(
        "iata_code,zone_name\nJFK,Atlantic/Azores\n"
    )
    return raw_dir
