-- uses: scored_reports
WITH bad AS (
    SELECT *, coalesce(observed_at > lag(observed_at) OVER station + INTERVAL 90 MINUTE, true) AS starts_episode
    FROM scored_reports
    WHERE timely AND wx_score = 1
    WINDOW station AS (PARTITION BY station_key ORDER BY observed_at)
)
SELECT station_key, min(observed_at) AS first_seen, max(observed_at) AS last_seen, count(*) AS reports,
    max(nullif(wind_ms_tenths, -9999)) AS max_wind_ms_tenths
FROM (SELECT *, sum(starts_episode::INT) OVER (PARTITION BY station_key ORDER BY observed_at) AS episode FROM bad)
GROUP BY station_key, episode
