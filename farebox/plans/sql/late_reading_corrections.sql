WITH first_seen AS (
  SELECT hour, station, payment, fare, ridership, min(CAST(received_at AT TIME ZONE 'UTC' AS DATE)) AS arrival_date
  FROM classified WHERE outcome = 'VALID_RECORDS' GROUP BY ALL
),
published AS (SELECT hour, min(arrival_date) AS published FROM first_seen GROUP BY hour),
late AS (SELECT DISTINCT arrival_date, hour, station, payment FROM first_seen JOIN published USING (hour) WHERE arrival_date > published)
SELECT l.arrival_date, l.hour AS "timestamp", l.station AS station_complex_id, l.payment AS payment_method,
       CAST(coalesce(sum(f.ridership) FILTER (f.arrival_date < l.arrival_date), 0) AS BIGINT) AS total_before,
       CAST(sum(f.ridership) FILTER (f.arrival_date <= l.arrival_date) AS BIGINT) AS total_after,
       count(*) FILTER (f.arrival_date = l.arrival_date) AS late_readings
FROM late l JOIN first_seen f USING (hour, station, payment)
GROUP BY ALL
