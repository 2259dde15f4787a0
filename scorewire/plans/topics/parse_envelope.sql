SELECT msg_partition, msg_offset, key, value, "expiredType", "expiredValue", "existType", ch, incr,
    "zSetEntries"
FROM envelope_fields
