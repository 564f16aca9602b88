SELECT topic, partition_no, msg_offset, preview FROM levelled_messages
