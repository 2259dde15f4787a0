SELECT server_name,
    coalesce(nullif(regexp_extract(line_text, '(SEVERE|WARNING|INFO|FINE): ', 1), ''), 'NONE')
        AS log_level,
    count(*) AS line_count, count(*) FILTER (contains(line_text, 'Risk for customer')) AS risk_lines
FROM app_log
GROUP BY ALL
