SELECT group_name, topic, partition_no, msg_offset FROM group_messages WHERE unread
