SELECT line_id, "timestamp", station_complex_id, payment_method, ridership
FROM stored_parsed WHERE n_fields >= 5 AND ridership IS NOT NULL
