SELECT station_complex_id, CAST(arg_min(hod, (-t, hod)) AS INTEGER) AS peak_hour,
       CAST(max(t) AS BIGINT) AS peak_total, CAST(sum(t) AS BIGINT) AS station_total
FROM (SELECT station_complex_id, hour("timestamp") AS hod, sum(ridership) AS t FROM cleaned GROUP BY ALL)
GROUP BY station_complex_id
