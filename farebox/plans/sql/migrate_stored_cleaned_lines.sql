WITH parts AS (
  SELECT f[1] AS t, f[2] AS station, f[3] AS payment, array_to_string(f[4:len(f) - 1], ',') AS fare, f[len(f)] AS riders
  FROM stored_fields WHERE len(f) >= 5
),
typed AS (
  SELECT CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:00:00') THEN TRY_CAST(t AS TIMESTAMP) END AS "timestamp",
         station, payment, fare, CASE WHEN regexp_full_match(riders, '[+-]?[0-9]+') THEN TRY_CAST(riders AS BIGINT) END AS riders
  FROM parts
)
SELECT DISTINCT "timestamp", station AS station_complex_id, payment AS payment_method, fare AS fare_class_category, CAST(riders AS INTEGER) AS ridership
FROM typed
WHERE "timestamp" IS NOT NULL AND riders BETWEEN 1 AND 2147483647
  AND NOT list_bool_or(list_transform([station, payment, fare], lambda v: regexp_full_match(v, '[\x00-\x20]*') OR lower(v) IN ('null', 'none')))
