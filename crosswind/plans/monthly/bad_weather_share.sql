-- uses: backfill_months_with_restart
SELECT month, enriched_rows, bad_rows, 100 * bad_rows / enriched_rows AS share_pct,
    CASE WHEN 100 * bad_rows < 10 * enriched_rows THEN 'low'
        WHEN 100 * bad_rows > 15 * enriched_rows THEN 'high' ELSE 'usual' END AS verdict
FROM backfill_months_with_restart
