SELECT a.service_date, a.station_complex_id, a.total_ridership,
       CAST(sum(b.total_ridership) AS BIGINT) AS rolling_7day, CAST(count(*) AS INTEGER) AS days_reporting
FROM daily a JOIN daily b ON a.station_complex_id = b.station_complex_id
 AND b.service_date BETWEEN a.service_date - 6 AND a.service_date
GROUP BY a.service_date, a.station_complex_id, a.total_ridership
