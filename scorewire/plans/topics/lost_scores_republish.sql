SELECT customer AS key, risk_time, score, json_object(
    'customer', customer, 'score', score + 0,
    'riskDate', strftime(risk_time, '%Y-%m-%dT%H:%M:%S.%fZ')
)::VARCHAR AS value
FROM (
    SELECT customer, risk_time, score_value AS score FROM log_objects
    WHERE customer <> '' AND score_value IS NOT NULL AND risk_time IS NOT NULL
    EXCEPT
    SELECT customer, risk_time, score FROM readings
)
