SELECT * FROM station_hourly
