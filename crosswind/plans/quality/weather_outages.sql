-- uses: valid_readings
SELECT usaf, wban, previous + INTERVAL 1 HOUR AS gap_start, ts_utc AS gap_end,
    ((epoch(ts_utc) - epoch(previous)) / 3600 - 1)::BIGINT AS missing_hours
FROM (SELECT usaf, wban, ts_utc, lag(ts_utc) OVER (PARTITION BY usaf, wban ORDER BY ts_utc) AS previous FROM valid_readings)
WHERE epoch(ts_utc) - epoch(previous) > 3600
