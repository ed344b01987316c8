WITH judged AS (
  SELECT CASE WHEN NOT bad_time THEN CAST(year(parsed) AS INTEGER) END AS year, NOT bad_time AND rest_outcome = 'VALID_RECORDS' AS valid
  FROM classified
),
counts AS (SELECT year, count(*) AS lines, count(*) FILTER (NOT valid) AS rejected_lines, count(*) FILTER (valid) AS valid_lines FROM judged GROUP BY year),
kept AS (
  SELECT CAST(year("timestamp") AS INTEGER) AS year, count(*) AS readings, CAST(sum(ridership) AS BIGINT) AS riders,
         count(DISTINCT ("timestamp", station_complex_id, payment_method)) AS totals
  FROM cleaned_all_years GROUP BY 1
)
SELECT c.year, lines, rejected_lines, valid_lines, coalesce(readings, 0) AS cleaned_readings,
       coalesce(totals, 0) AS hourly_totals, coalesce(riders, 0) AS total_ridership
FROM counts c LEFT JOIN kept k ON c.year = k.year
