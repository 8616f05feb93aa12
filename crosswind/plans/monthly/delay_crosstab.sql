-- uses: enriched_months
SELECT month, bad_wx_flag,
    count(*) FILTER (arr_delay IS NULL OR arr_delay <= 30) AS not_delayed, count(*) FILTER (arr_delay > 30) AS delayed
FROM enriched_months
GROUP BY month, bad_wx_flag
