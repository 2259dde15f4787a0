SELECT file_id, line_no,
    left(line_text, instr(line_text, '{') - 1) AS lead_text,
    substr(line_text, instr(line_text, '{')) AS json_tail
FROM app_log
WHERE contains(line_text, '{')
