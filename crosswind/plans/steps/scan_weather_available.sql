-- uses: weather_manifest
SELECT * FROM weather_lines WHERE file_name IN (SELECT file_name FROM weather_manifest)
