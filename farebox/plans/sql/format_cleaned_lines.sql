SELECT strftime("timestamp", '%Y-%m-%d %H:%M:%S') || ',' || station_complex_id || ',' || payment_method
       || ',' || fare_class_category || ',' || CAST(ridership AS VARCHAR) AS line FROM cleaned
