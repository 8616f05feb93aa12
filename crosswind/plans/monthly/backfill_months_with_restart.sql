-- uses: enriched_months
SELECT month, count(*) AS enriched_rows, count(*) FILTER (bad_wx_flag = 1) AS bad_rows,
    count(*) FILTER (arr_delay > 30) AS delayed_rows, count(*) FILTER (manufacturer = 'UNKNOWN') AS unknown_maker_rows
FROM enriched_months
GROUP BY month
