SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE line = '') AS blank_lines,
       count(*) FILTER (WHERE starts_with(line, 'transit_timestamp')) AS header_lines, max(line_no) AS max_line_no,
       min(received_at) AS received_at, count(*) - count(DISTINCT line_id) AS repeated_rows
FROM ridership_lines GROUP BY 1
