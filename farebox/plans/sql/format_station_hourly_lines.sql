SELECT strftime("timestamp", '%Y-%m-%d %H:%M:%S') || ',' || station_complex_id || ',' || payment_method
       || ',' || CAST(total_ridership AS VARCHAR) AS line FROM station_hourly
