WITH spans AS (SELECT station_complex_id, min("timestamp") AS a, max("timestamp") AS b FROM hourly GROUP BY 1),
grid AS (SELECT station_complex_id, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS "timestamp" FROM spans)
SELECT g.station_complex_id, g."timestamp", CAST(coalesce(h.total_ridership, 0) AS BIGINT) AS total_ridership,
       h.total_ridership IS NOT NULL AS observed
FROM grid g LEFT JOIN hourly h USING (station_complex_id, "timestamp")
