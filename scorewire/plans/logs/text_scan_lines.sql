SELECT file_id, line_no, value FROM text_lines
