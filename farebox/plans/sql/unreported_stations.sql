SELECT station_complex_id, station_complex, borough FROM station_complexes
WHERE station_complex_id NOT IN (SELECT station_complex_id FROM cleaned)
