WITH split AS (
    SELECT file_name, line_no, regexp_extract_all(line_text, '-?[0-9]{1,9}')::BIGINT[] AS f
    FROM weather_lines
    WHERE regexp_full_match(file_name, '[0-9]{6}-[0-9]{5}-[0-9]{4}\.gz')
      AND regexp_full_match(line_text, '[ \t]*-?[0-9]{1,9}([ \t]+-?[0-9]{1,9}){3,11}[ \t]*')
), timed AS (
    SELECT *, try_strptime(concat_ws('-', substr(file_name, 14, 4), f[2], f[3]), '%Y-%m-%d')::DATE AS flight_date
    FROM split
    WHERE f[1] = try_cast(substr(file_name, 14, 4) AS INT) AND f[4] BETWEEN 0 AND 23
)
SELECT file_name, line_no, flight_date, f[4]::INT AS hour, date_trunc('month', flight_date)::DATE AS month,
    try_cast(substr(file_name, 1, 6) AS INT) AS usaf, try_cast(substr(file_name, 8, 5) AS INT) AS wban,
    timezone('UTC', flight_date::TIMESTAMP + to_hours(f[4])) AS ts_utc,
    nullif(f[5], -9999) AS temp_c_tenths, nullif(f[6], -9999) AS dewpt_c_tenths,
    nullif(f[7], -9999) AS slp_hpa_tenths, nullif(f[8], -9999) AS wind_dir_deg,
    nullif(f[9], -9999) AS wind_ms_tenths, nullif(f[10], -9999) AS sky_cover_code,
    nullif(f[11], -9999) AS precip_1hr_mm_tenths, nullif(f[12], -9999) AS precip_6hr_mm_tenths,
    nullif(f[9], -9999) / 10 * 1.94384 AS wind_kt
FROM timed
WHERE flight_date IS NOT NULL
