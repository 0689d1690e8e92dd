SELECT source_name, dt, file_name, line_no, line, reason FROM routed_lines WHERE reason IS NOT NULL
