SELECT * FROM system_hourly
