SELECT * FROM station_history WHERE ctry = 'US' AND icao LIKE 'K%'
