WITH spans AS (SELECT station_complex_id, min("timestamp") AS a, max("timestamp") AS b FROM hourly GROUP BY 1),
hours AS (SELECT unnest(generate_series((SELECT min(a) FROM spans), (SELECT max(b) FROM spans), INTERVAL 1 HOUR)) AS h),
states AS (
  SELECT h, s.station_complex_id, r."timestamp" IS NULL AS silent
  FROM hours JOIN spans s ON h BETWEEN a AND b LEFT JOIN hourly r ON r.station_complex_id = s.station_complex_id AND r."timestamp" = h
),
moves AS (SELECT *, coalesce(lag(silent) OVER (PARTITION BY station_complex_id ORDER BY h), false) AS was_silent FROM states)
SELECT h AS "timestamp", count(station_complex_id) AS expected_stations, count(*) FILTER (silent) AS silent_stations,
       count(*) FILTER (silent AND NOT was_silent) AS fell_silent, count(*) FILTER (was_silent AND NOT silent) AS resumed
FROM hours LEFT JOIN moves USING (h) GROUP BY h
