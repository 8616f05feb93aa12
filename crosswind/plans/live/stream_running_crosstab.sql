-- uses: flagged_flights
SELECT month, bad_wx_flag, count(*) FILTER (NOT f.delayed) AS not_delayed, count(*) FILTER (f.delayed) AS delayed,
    max(loaded_at) AS last_loaded_at
FROM flagged_flights f
GROUP BY month, bad_wx_flag
