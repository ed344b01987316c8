WITH newest AS (SELECT source_file AS f FROM ridership_lines ORDER BY received_at DESC, source_file DESC LIMIT 1),
readings AS (
  SELECT hour AS "timestamp", station AS station_complex_id, payment AS payment_method, fare, ridership, bool_and(source_file = f) AS gone
  FROM classified, newest WHERE outcome = 'VALID_RECORDS' GROUP BY ALL
)
SELECT "timestamp", station_complex_id, payment_method, count(*) FILTER (gone) AS withdrawn_readings,
       CAST(sum(ridership) AS BIGINT) AS total_before, CAST(coalesce(sum(ridership) FILTER (NOT gone), 0) AS BIGINT) AS total_after
FROM readings GROUP BY ALL HAVING bool_or(gone)
