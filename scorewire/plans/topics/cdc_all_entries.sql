SELECT msg_partition, msg_offset, entry_no, store_key, element_text, entry.score AS entry_score,
    (element_body ->> 'email') AS email, (element_body ->> 'birthDay') AS "birthDay"
FROM entries
