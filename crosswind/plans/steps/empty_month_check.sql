-- uses: weather_file_manifest
SELECT month, airport, file_name FROM weather_file_manifest WHERE status = 'empty_month'
