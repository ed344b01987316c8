SELECT "timestamp", station_complex_id,
       CAST(coalesce(sum(ridership) FILTER (WHERE payment_method = 'tap'), 0) AS BIGINT) AS tap,
       CAST(coalesce(sum(ridership) FILTER (WHERE payment_method = 'card'), 0) AS BIGINT) AS card,
       CAST(coalesce(sum(ridership) FILTER (WHERE payment_method NOT IN ('tap', 'card')), 0) AS BIGINT) AS other,
       CAST(sum(ridership) AS BIGINT) AS total
FROM cleaned GROUP BY ALL
