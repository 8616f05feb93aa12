-- uses: enriched_months
SELECT * EXCLUDE (month, origin_legacy, dest_legacy) FROM enriched_months WHERE month = DATE '2023-12-01'
