SELECT f.source_file,
       count(c.outcome) AS total_records,
       count(*) FILTER (WHERE c.outcome = 'VALID_RECORDS') AS valid_records,
       count(*) FILTER (WHERE c.outcome = 'FILTERED_WRONG_YEAR') AS filtered_wrong_year,
       count(*) FILTER (WHERE c.outcome = 'INVALID_TIMESTAMP') AS invalid_timestamp,
       count(*) FILTER (WHERE c.outcome = 'INVALID_STATION_ID') AS invalid_station_id,
       count(*) FILTER (WHERE c.outcome = 'INVALID_RIDERSHIP') AS invalid_ridership,
       count(*) FILTER (WHERE c.outcome = 'NULL_PAYMENT_METHOD') AS null_payment_method,
       count(*) FILTER (WHERE c.outcome = 'NULL_FARE_CLASS_CATEGORY') AS null_fare_class_category
FROM (SELECT DISTINCT source_file FROM ridership_lines) f LEFT JOIN classified c USING (source_file)
GROUP BY f.source_file
