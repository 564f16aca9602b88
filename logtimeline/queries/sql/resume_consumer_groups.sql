SELECT group_name, topic, partition_no, msg_offset, epoch_s, text AS message_text
FROM group_messages
WHERE unread
