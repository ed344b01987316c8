SELECT CAST("timestamp" AS DATE) AS service_date,
       arg_min("timestamp", (-total_ridership, "timestamp")) AS peak_hour,
       max(total_ridership) AS peak_total, CAST(sum(total_ridership) AS BIGINT) AS day_total
FROM system_hourly GROUP BY 1
