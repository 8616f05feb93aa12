-- uses: weather_file_manifest
SELECT DISTINCT airport, file_name FROM weather_file_manifest WHERE file_name IS NOT NULL
