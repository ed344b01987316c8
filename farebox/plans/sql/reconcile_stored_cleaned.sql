WITH fresh AS (
  SELECT DISTINCT strftime("timestamp", '%Y-%m-%d %H:%M:%S') || ',' || station_complex_id || ',' || payment_method
         || ',' || fare_class_category || ',' || CAST(ridership AS VARCHAR) AS line FROM cleaned),
stored AS (SELECT line, count(*) AS stored_copies FROM cleaned_lines GROUP BY 1)
SELECT line, CASE WHEN f.line IS NULL THEN 'STORED_ONLY' ELSE 'FRESH_ONLY' END AS side,
       CAST(coalesce(s.stored_copies, 0) AS BIGINT) AS stored_copies
FROM stored s FULL OUTER JOIN fresh f USING (line)
WHERE f.line IS NULL OR s.line IS NULL
