SELECT line_text AS value FROM app_log
