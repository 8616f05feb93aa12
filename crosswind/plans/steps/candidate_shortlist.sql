-- uses: ranked_airports
SELECT request_id, rank, ident, iata_code, score FROM classify_airport_input JOIN ranked_airports USING (text)
