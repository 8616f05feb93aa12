-- uses: shortlist_distances
SELECT request_id, ident, distance_km FROM shortlist_distances
