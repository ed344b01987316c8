SELECT 'payment_method' AS column_name, payment_method AS value, count(*) AS readings,
       CAST(sum(ridership) AS BIGINT) AS total_ridership, count(DISTINCT station_complex_id) AS stations
FROM cleaned GROUP BY ALL
UNION ALL
SELECT 'fare_class_category', fare_class_category, count(*), CAST(sum(ridership) AS BIGINT), count(DISTINCT station_complex_id)
FROM cleaned GROUP BY ALL
