SELECT topic, partition_no, msg_offset, log_level FROM levelled_messages WHERE series = 'responses'
