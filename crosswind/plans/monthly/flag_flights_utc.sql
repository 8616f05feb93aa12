-- uses: flagged_flights
WITH zones AS MATERIALIZED (
    SELECT * FROM airport_zones
    WHERE zone_name IN (SELECT name FROM pg_timezone_names() WHERE contains(name, '/') OR name = 'UTC')
), zoned AS MATERIALIZED (
    SELECT f.*, zone_name FROM flagged_flights f LEFT JOIN zones ON iata_code = origin
), timed AS (
    -- DuckDB reads a repeated clock time as the later instant, so the hour before is tried first.
    SELECT row_ord, origin, dest, bad_wx_flag AS local_flag,
        CASE WHEN timezone(zone_name, timezone(zone_name, sched_local) - INTERVAL 1 HOUR) = sched_local
            THEN timezone(zone_name, sched_local) - INTERVAL 1 HOUR ELSE timezone(zone_name, sched_local) END AS sched_utc
    FROM zoned
), hours AS (
    SELECT station, epoch(ts_utc) / 3600 AS hour, max(wx_score) AS score FROM airport_readings GROUP BY 1, 2
)
SELECT row_ord, sched_utc, o.score AS origin_score, d.score AS dest_score,
    greatest(o.score, d.score, 0) AS bad_wx_flag, greatest(o.score, d.score, 0) <> local_flag AS flag_changed
FROM timed
LEFT JOIN hours o ON o.station = origin AND o.hour = floor(epoch(sched_utc) / 3600)
LEFT JOIN hours d ON d.station = dest AND d.hour = floor(epoch(sched_utc) / 3600)
