SELECT service_date, CAST(rank AS INTEGER) AS rank, station_complex_id, total_ridership
FROM (SELECT *, row_number() OVER (PARTITION BY service_date ORDER BY total_ridership DESC, station_complex_id) AS rank FROM daily)
WHERE rank <= 10
