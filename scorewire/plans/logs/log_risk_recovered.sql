SELECT file_id, line_no, customer, score_value AS score, risk_time,
    CASE WHEN contains(line_text, 'INFO: Risk for customer: ') THEN 'earlier_brace'
        WHEN contains(lower(line_text), 'risk for') THEN 'other_marker'
        WHEN contains(line_text, ' with timestamp: ') THEN 'sent_message'
        ELSE 'unmarked' END AS missed_because
FROM log_objects
WHERE customer <> '' AND score_value IS NOT NULL AND risk_time IS NOT NULL
    AND NOT (contains(line_text, 'INFO: Risk for customer: ')
        AND regexp_matches(line_text, '^[^{]*[{]\s*"'))
