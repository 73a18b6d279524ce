SELECT file_id, line_no, value FROM {{file_lines}}
