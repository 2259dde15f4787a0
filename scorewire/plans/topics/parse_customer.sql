SELECT msg_partition, msg_offset, (payload_body ->> 'email') AS email,
    (payload_body ->> 'birthDay') AS "birthDay"
FROM envelopes
