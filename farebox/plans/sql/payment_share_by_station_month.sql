SELECT month, station_complex_id, payment_method, total_ridership,
       total_ridership / sum(total_ridership) OVER (PARTITION BY month, station_complex_id) AS share
FROM (SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, station_complex_id, payment_method,
             CAST(sum(ridership) AS BIGINT) AS total_ridership FROM cleaned GROUP BY ALL)
