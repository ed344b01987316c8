SELECT line_id, source_file, line_no, line FROM ridership_lines WHERE NOT starts_with(line, 'transit_timestamp')
