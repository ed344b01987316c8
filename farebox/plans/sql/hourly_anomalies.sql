WITH k AS (SELECT *, isodow("timestamp") AS wd, hour("timestamp") AS hod FROM hourly),
s AS (SELECT station_complex_id, wd, hod, count(*) AS n, avg(total_ridership) AS mean_ridership,
             stddev_samp(total_ridership) AS stddev_ridership FROM k GROUP BY ALL)
SELECT station_complex_id, "timestamp", total_ridership, mean_ridership, stddev_ridership,
       (total_ridership - mean_ridership) / stddev_ridership AS z
FROM k JOIN s USING (station_complex_id, wd, hod)
WHERE n >= 3 AND stddev_ridership <> 0 AND abs((total_ridership - mean_ridership) / stddev_ridership) >= 3
