SELECT c.counter, CAST(coalesce(n.records, 0) AS BIGINT) AS records
FROM (VALUES ('TOTAL_RECORDS'), ('VALID_RECORDS'), ('FILTERED_WRONG_YEAR'), ('INVALID_TIMESTAMP'),
             ('INVALID_STATION_ID'), ('INVALID_RIDERSHIP'), ('NULL_PAYMENT_METHOD'), ('NULL_FARE_CLASS_CATEGORY')) c(counter)
LEFT JOIN (SELECT outcome AS counter, count(*) AS records FROM classified GROUP BY 1
           UNION ALL SELECT 'TOTAL_RECORDS', count(*) FROM classified) n USING (counter)
