WITH refused AS (SELECT * FROM classified WHERE outcome <> 'VALID_RECORDS' AND n_fields >= 12),
times AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(time_text AS TIMESTAMP)
         WHEN regexp_full_match(time_text, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(time_text, '%m/%d/%Y %H:%M:%S')
    END AS exact_time,
    CASE WHEN regexp_full_match(rid_text, '[+-]?[0-9]{1,3}(,[0-9]{3})+(\.0+)?') OR regexp_full_match(rid_text, '[+-]?[0-9]+\.0+')
         THEN string_split(replace(rid_text, ',', ''), '.')[1] ELSE rid_text END AS plain
  FROM refused
),
again AS (
  SELECT line_id, date_trunc('hour', coalesce(exact_time, parsed)) AS "timestamp", station AS station_complex_id, payment AS payment_method,
         fare AS fare_class_category, CASE WHEN regexp_full_match(plain, '[+-]?[0-9]+') THEN TRY_CAST(plain AS BIGINT) END AS riders
  FROM times WHERE NOT station_missing AND NOT payment_missing AND NOT fare_missing
),
found AS (
  SELECT "timestamp", station_complex_id, payment_method, fare_class_category, CAST(riders AS INTEGER) AS ridership, count(DISTINCT line_id) AS source_lines
  FROM again WHERE year("timestamp") = 2024 AND riders BETWEEN 1 AND 2147483647 GROUP BY ALL
)
SELECT * FROM found ANTI JOIN cleaned USING ("timestamp", station_complex_id, payment_method, fare_class_category, ridership)
