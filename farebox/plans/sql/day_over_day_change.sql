SELECT a.service_date, a.station_complex_id, a.total_ridership, b.total_ridership AS previous_total,
       a.total_ridership - b.total_ridership AS change
FROM daily a LEFT JOIN daily b ON a.station_complex_id = b.station_complex_id AND b.service_date = a.service_date - 1
