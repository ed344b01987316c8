SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, payment_method, fare_class_category,
       CAST(sum(ridership) AS BIGINT) AS total_ridership, count(*) AS readings,
       count(DISTINCT station_complex_id) AS stations
FROM cleaned GROUP BY ALL
