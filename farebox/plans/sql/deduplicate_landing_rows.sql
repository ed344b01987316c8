SELECT DISTINCT line_id, source_file, line_no, received_at, line FROM ridership_lines
