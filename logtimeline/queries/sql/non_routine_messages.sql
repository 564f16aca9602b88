SELECT topic, partition_no, msg_offset FROM levelled_messages WHERE spared
