WITH first_seen AS (
  SELECT hour, station, payment, fare, ridership, min(CAST(received_at AT TIME ZONE 'UTC' AS DATE)) AS d
  FROM classified WHERE outcome = 'VALID_RECORDS' GROUP BY ALL
),
last_month AS (SELECT date_trunc('month', max(d)) AS m FROM first_seen)
SELECT min(d) AS first_day, max(d) AS last_day, count(DISTINCT d) AS daily_batches, count(*) AS readings, CAST(sum(ridership) AS BIGINT) AS total_ridership
FROM first_seen, last_month
GROUP BY CASE WHEN date_trunc('month', d) < m THEN date_trunc('month', d) ELSE d END
