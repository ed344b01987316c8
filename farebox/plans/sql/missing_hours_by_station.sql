WITH g AS (SELECT station_complex_id, "timestamp",
            (epoch(lead("timestamp") OVER (PARTITION BY station_complex_id ORDER BY "timestamp")) - epoch("timestamp")) / 3600 - 1 AS gap
          FROM hourly)
SELECT station_complex_id,
       CAST((epoch(max("timestamp")) - epoch(min("timestamp"))) / 3600 + 1 AS BIGINT) AS span_hours,
       count(*) AS observed_hours,
       CAST((epoch(max("timestamp")) - epoch(min("timestamp"))) / 3600 + 1 - count(*) AS BIGINT) AS missing_hours,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap_hours
FROM g GROUP BY 1
