-- uses: placed_airports
SELECT ident, iata_code, airport_name, municipality, iso_country, latitude, longitude
FROM placed_airports
WHERE airport_type IN ('large_airport', 'medium_airport') AND iata_code IS NOT NULL
