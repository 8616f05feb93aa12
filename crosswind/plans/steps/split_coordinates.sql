-- uses: placed_airports
SELECT ident, a.coordinates, latitude, longitude FROM airport_codes a LEFT JOIN placed_airports USING (ident)
