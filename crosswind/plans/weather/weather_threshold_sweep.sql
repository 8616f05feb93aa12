-- uses: flagged_flights
WITH settings AS (
    SELECT * FROM unnest([15, 20, 25, 30, 35]) w(wind_limit), unnest([0, 10, 25]) p(precip_limit), unnest([7, 8, 9]) s(sky_limit)
), judged AS (
    SELECT settings.*, row_ord, delayed,
        coalesce(wind_kt > wind_limit OR precip_1hr_mm_tenths > precip_limit OR sky_cover_code >= sky_limit, false) AS bad
    FROM settings LEFT JOIN flagged_flights ON true
)
SELECT wind_limit, precip_limit, sky_limit,
    count(row_ord) FILTER (bad) AS bad_flights, count(row_ord) FILTER (bad AND delayed) AS bad_delayed,
    count(row_ord) FILTER (NOT bad) AS good_flights, count(row_ord) FILTER (NOT bad AND delayed) AS good_delayed
FROM judged
GROUP BY ALL
