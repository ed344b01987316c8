SELECT hour AS "timestamp", station AS station_complex_id, payment AS payment_method,
       fare AS fare_class_category, ridership, count(*) AS copies
FROM classified WHERE outcome = 'VALID_RECORDS' GROUP BY ALL HAVING count(*) >= 2
