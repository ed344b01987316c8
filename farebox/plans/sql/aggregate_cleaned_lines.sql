SELECT "timestamp", station_complex_id, payment_method, CAST(sum(ridership) AS BIGINT) AS total_ridership
FROM stored_parsed WHERE ridership IS NOT NULL AND n_fields >= 5 AND payment_method <> ''
GROUP BY ALL
