WITH lag_rows AS (
  SELECT source_file, received_at,
         (epoch_us(received_at) - epoch_us(hour + INTERVAL 1 HOUR)) / 3600000000.0 AS lag
  FROM classified WHERE outcome = 'VALID_RECORDS'),
m AS (SELECT source_file, min(lag) AS min_lag FROM lag_rows GROUP BY 1)
SELECT source_file, min(received_at) AS received_at, count(*) AS valid_rows, min(lag) AS min_lag_hours,
       max(lag) AS max_lag_hours, count(*) FILTER (WHERE lag - min_lag > 168) AS late_rows
FROM lag_rows JOIN m USING (source_file) GROUP BY source_file
