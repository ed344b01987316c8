SELECT station_complex_id, CAST(month("timestamp") AS INTEGER) AS month_of_year,
       CAST(coalesce(sum(ridership) FILTER (WHERE year("timestamp") = 2023), 0) AS BIGINT) AS total_2023,
       CAST(coalesce(sum(ridership) FILTER (WHERE year("timestamp") = 2024), 0) AS BIGINT) AS total_2024,
       CASE WHEN coalesce(sum(ridership) FILTER (WHERE year("timestamp") = 2023), 0) <> 0
            THEN coalesce(sum(ridership) FILTER (WHERE year("timestamp") = 2024), 0)
                 / sum(ridership) FILTER (WHERE year("timestamp") = 2023) END AS ratio
FROM cleaned_all_years WHERE year("timestamp") IN (2023, 2024) GROUP BY ALL
