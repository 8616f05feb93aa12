-- uses: ranked_airports
SELECT DISTINCT text, lower(municipality) AS town, score FROM ranked_airports WHERE rank <= 5
