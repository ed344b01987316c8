SELECT station_complex_id, count(*) AS readings, CAST(sum(ridership) AS BIGINT) AS total_ridership,
       min("timestamp") AS first_hour, max("timestamp") AS last_hour
FROM cleaned WHERE station_complex_id NOT IN (SELECT station_complex_id FROM station_complexes) GROUP BY 1
