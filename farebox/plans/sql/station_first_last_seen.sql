SELECT station_complex_id, min("timestamp") AS first_hour, max("timestamp") AS last_hour,
       count(DISTINCT "timestamp") AS hours, CAST(sum(ridership) AS BIGINT) AS total_ridership
FROM cleaned GROUP BY ALL
