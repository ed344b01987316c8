WITH spans AS (SELECT station_complex_id, min(service_date) AS a, max(service_date) AS b FROM daily GROUP BY 1),
days AS (
  SELECT g.station_complex_id, g.d, coalesce(total_ridership, 0) AS n
  FROM (SELECT station_complex_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS d FROM spans) g
  LEFT JOIN daily r ON r.station_complex_id = g.station_complex_id AND r.service_date = g.d
),
weeks AS (
  SELECT c.station_complex_id, c.d, CAST(floor((x.d - c.d) / 7.0) AS INTEGER) AS week, sum(x.n) AS n
  FROM days c JOIN spans s ON s.station_complex_id = c.station_complex_id AND c.d - 42 >= a AND c.d + 41 <= b
  JOIN days x ON x.station_complex_id = c.station_complex_id AND x.d BETWEEN c.d - 42 AND c.d + 41
  GROUP BY ALL
),
candidates AS (
  SELECT station_complex_id, d, CAST(sum(n) FILTER (week < 0) AS BIGINT) AS total_before, CAST(sum(n) FILTER (week >= 0) AS BIGINT) AS total_after
  FROM weeks GROUP BY ALL
  HAVING min(n) FILTER (week >= 0) > max(n) FILTER (week < 0) OR max(n) FILTER (week >= 0) < min(n) FILTER (week < 0)
)
SELECT station_complex_id, d AS shift_date, total_before, total_after FROM candidates c
WHERE NOT EXISTS (
  SELECT 1 FROM candidates o WHERE o.station_complex_id = c.station_complex_id AND o.d <> c.d AND abs(o.d - c.d) <= 41
    AND (abs(o.total_after - o.total_before) > abs(c.total_after - c.total_before)
         OR abs(o.total_after - o.total_before) = abs(c.total_after - c.total_before) AND o.d < c.d))
