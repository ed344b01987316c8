SELECT line_id, source_file, line_no, outcome AS reason, line FROM classified WHERE outcome <> 'VALID_RECORDS'
