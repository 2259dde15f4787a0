SELECT count(*) AS risk_lines FROM app_log WHERE contains(line_text, 'Risk for customer')
