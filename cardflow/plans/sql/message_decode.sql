SELECT msg_partition, msg_offset, msg_ts, try(decode(msg_value)) AS message FROM pos_messages
