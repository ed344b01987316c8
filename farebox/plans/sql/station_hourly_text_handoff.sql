SELECT f[1] AS "timestamp", f[2] AS station_complex_id, f[3] AS payment_method,
       CAST(sum(CAST(f[5] AS BIGINT)) AS BIGINT) AS total_ridership
FROM (SELECT string_split(strftime("timestamp", '%Y-%m-%d %H:%M:%S') || ',' || station_complex_id || ',' || payment_method
                          || ',' || fare_class_category || ',' || CAST(ridership AS VARCHAR), ',') AS f FROM cleaned)
WHERE len(f) >= 5 AND regexp_full_match(f[5], '[+-]?[0-9]+')
  AND try_cast(f[5] AS BIGINT) BETWEEN -2147483648 AND 2147483647 AND f[3] <> ''
GROUP BY ALL
