SELECT topic, partition_no, msg_offset FROM retained
