SELECT substr(icao, 2) AS airport, try_cast(usaf AS INT) AS usaf, try_cast(wban AS INT) AS wban,
    row_ord, begin_date, end_date
FROM station_history h
WHERE ctry = 'US' AND icao LIKE 'K%'
  AND regexp_full_match(h.usaf, '[0-9]{1,9}') AND h.usaf <> '999999'
  AND regexp_full_match(h.wban, '[0-9]{1,9}') AND h.wban <> '99999'
