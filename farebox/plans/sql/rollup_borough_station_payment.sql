WITH j AS (SELECT s.borough, c.station_complex_id, c.payment_method, c.ridership
           FROM cleaned c LEFT JOIN station_complexes s USING (station_complex_id))
SELECT 0 AS level, borough, station_complex_id, payment_method, CAST(sum(ridership) AS BIGINT) AS total_ridership FROM j GROUP BY ALL
UNION ALL SELECT 1, borough, station_complex_id, NULL, CAST(sum(ridership) AS BIGINT) FROM j GROUP BY borough, station_complex_id
UNION ALL SELECT 2, borough, NULL, NULL, CAST(sum(ridership) AS BIGINT) FROM j GROUP BY borough
UNION ALL SELECT 3, NULL, NULL, NULL, CAST(sum(ridership) AS BIGINT) FROM j
