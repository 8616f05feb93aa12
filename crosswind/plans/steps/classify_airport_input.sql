WITH stripped AS (
    SELECT request_id, regexp_replace(airport_text, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS typed FROM airport_requests
)
SELECT request_id,
    CASE WHEN regexp_full_match(typed, '\p{L}{4}') THEN 'icao'
        WHEN regexp_full_match(typed, '\p{L}{3}') THEN 'iata' ELSE 'text' END AS kind,
    CASE kind WHEN 'icao' THEN regexp_replace(upper(typed), '^K', '') WHEN 'iata' THEN upper(typed) END AS code,
    CASE WHEN kind = 'text' THEN nullif(lower(typed), '') END AS text
FROM stripped
