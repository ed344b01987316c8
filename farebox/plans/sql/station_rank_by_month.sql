SELECT month, station_complex_id, total_ridership,
       CAST(rank() OVER (PARTITION BY month ORDER BY total_ridership DESC) AS INTEGER) AS rank
FROM (SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, station_complex_id,
             CAST(sum(ridership) AS BIGINT) AS total_ridership FROM cleaned GROUP BY ALL)
