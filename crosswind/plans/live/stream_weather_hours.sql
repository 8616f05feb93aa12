-- uses: scored_reports, build_station_map
SELECT airport AS station, to_timestamp(floor(epoch(observed_at) / 3600) * 3600) AS ts_utc,
    count(*) AS reports, max(wx_score) AS wx_score
FROM (
    SELECT * FROM scored_reports
    QUALIFY row_number() OVER (PARTITION BY station_key, observed_at ORDER BY sent_at DESC, message_id DESC) = 1
)
JOIN build_station_map ON station_key = printf('%06d-%05d', usaf, wban)
GROUP BY 1, 2
