SELECT CAST(station_complex_id AS BIGINT) AS numeric_id, list_sort(list(DISTINCT station_complex_id)) AS variants,
       count(*) AS readings
FROM cleaned WHERE regexp_full_match(station_complex_id, '[0-9]{1,18}')
GROUP BY 1 HAVING count(DISTINCT station_complex_id) >= 2
