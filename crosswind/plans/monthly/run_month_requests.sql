-- uses: resolve_airports, ingest_coverage, backfill_months_with_restart
WITH judged AS (
    SELECT request_id, airport, data_year, data_month, enriched_rows, bad_rows,
        CASE
            WHEN NOT coalesce(data_year BETWEEN 1000 AND 9999 AND data_month BETWEEN 1 AND 12, false) THEN 'bad_month'
            WHEN airport IS NULL THEN 'no_airport'
            WHEN flights IS NULL THEN 'no_flights'
            WHEN weather_rows = 0 THEN 'no_weather'
            ELSE 'done'
        END AS status
    FROM airport_requests JOIN resolve_airports USING (request_id)
    LEFT JOIN (SELECT * FROM ingest_coverage JOIN backfill_months_with_restart USING (month))
        ON year(month) = data_year AND month(month) = data_month
)
SELECT request_id, airport, status,
    CASE WHEN status = 'done' THEN printf('joined_sample_%s_%d_%02d.parquet', airport, data_year, data_month) END AS output_name,
    CASE WHEN status = 'done' THEN enriched_rows END AS enriched_rows,
    CASE WHEN status = 'done' THEN bad_rows END AS bad_rows
FROM judged
