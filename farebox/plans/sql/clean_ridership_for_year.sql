SELECT DISTINCT hour AS "timestamp", station AS station_complex_id, payment AS payment_method,
       fare AS fare_class_category, ridership
FROM classified WHERE NOT bad_time AND year(parsed) = 2023 AND rest_outcome = 'VALID_RECORDS'
