SELECT row_ord, try_cast(usaf AS INT) AS usaf, try_cast(wban AS INT) AS wban
FROM station_history h
WHERE regexp_full_match(h.usaf, '[0-9]{1,9}') AND h.usaf <> '999999'
  AND regexp_full_match(h.wban, '[0-9]{1,9}') AND h.wban <> '99999'
