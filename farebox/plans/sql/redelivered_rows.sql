SELECT line_id, min(source_file) AS source_file, count(*) AS copies FROM ridership_lines GROUP BY 1 HAVING count(*) > 1
