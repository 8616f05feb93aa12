-- uses: airport_candidates
SELECT r.request_id, kind, coalesce(code, iata_code) AS airport, municipality, airport_name
FROM airport_requests r JOIN classify_airport_input USING (request_id)
LEFT JOIN airport_candidates c ON c.request_id = r.request_id AND rank = coalesce(nullif(pick, 0), 1)
