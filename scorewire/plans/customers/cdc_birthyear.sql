SELECT msg_partition, msg_offset, email, "birthDay", "birthYear" FROM profiles
