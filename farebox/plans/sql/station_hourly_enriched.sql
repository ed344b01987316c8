SELECT t."timestamp", t.station_complex_id, t.payment_method, t.total_ridership,
       s.station_complex, s.borough, s.latitude, s.longitude
FROM station_hourly t LEFT JOIN station_complexes s USING (station_complex_id)
