SELECT msg_partition, msg_offset, "zSetEntries"[1].element AS element,
    "zSetEntries"[1].score AS entry_score, payload
FROM envelopes
