SELECT customer AS key, pair_json AS value FROM pairs
