SELECT DISTINCT hour AS "timestamp", station AS station_complex_id, payment AS payment_method,
       fare AS fare_class_category, ridership, line_id, source_file
FROM classified WHERE outcome = 'VALID_RECORDS'
