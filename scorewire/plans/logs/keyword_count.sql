SELECT count(*) FILTER (contains(value, 'a')) AS num_a,
    count(*) FILTER (contains(value, 'b')) AS num_b
FROM text_lines
