SELECT risk_time::DATE AS risk_day, count(*) FILTER (in_topic AND in_log) AS in_both,
    count(*) FILTER (NOT in_log) AS topic_only, count(*) FILTER (NOT in_topic) AS log_only
FROM scorings
GROUP BY ALL
