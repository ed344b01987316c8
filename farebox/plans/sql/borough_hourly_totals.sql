SELECT c."timestamp", s.borough, CAST(sum(c.ridership) AS BIGINT) AS total_ridership
FROM cleaned c LEFT JOIN station_complexes s USING (station_complex_id) GROUP BY ALL
