SELECT "timestamp", station_complex_id, payment_method, fare_class_category,
       CAST(sum(ridership) AS BIGINT) AS total_ridership FROM cleaned GROUP BY ALL
