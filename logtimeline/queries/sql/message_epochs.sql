SELECT topic, partition_no, msg_offset, epoch_s, floor(arrived_us / 1e6)::BIGINT AS arrived_s
FROM messages
