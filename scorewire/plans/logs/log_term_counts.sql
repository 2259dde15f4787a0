SELECT term_id, term, count(file_id) AS line_count, count(DISTINCT file_id) AS file_count
FROM search_terms LEFT JOIN app_log ON contains(line_text, term)
GROUP BY term_id, term
