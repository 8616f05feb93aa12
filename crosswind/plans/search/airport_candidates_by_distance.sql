-- uses: shortlist_distances
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY distance_km, iata_code, ident))::INT AS rank,
    ident, iata_code, score, distance_km
FROM shortlist_distances
QUALIFY rank <= 5
