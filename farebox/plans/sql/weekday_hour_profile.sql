SELECT station_complex_id, CAST(isodow("timestamp") AS INTEGER) AS weekday,
       CAST(hour("timestamp") AS INTEGER) AS hour_of_day, count(*) AS hours, avg(total_ridership) AS mean_ridership
FROM hourly GROUP BY ALL
