-- uses: ranked_airports
SELECT request_id, ident, iata_code, score,
    2 * 6371.0088 * asin(sqrt(least(1, greatest(0, pow(sin(radians(latitude - near_lat) / 2), 2)
            + cos(radians(near_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - near_lon) / 2), 2))))) AS distance_km
FROM airport_requests JOIN classify_airport_input USING (request_id) JOIN ranked_airports USING (text)
WHERE isfinite(near_lat) AND isfinite(near_lon)
