-- Messages in their readable form.
SELECT topic, partition_no, msg_offset, site, series,
    CASE WHEN stamp_us BETWEEN epoch_us(TIMESTAMP '1900-01-01')
            AND epoch_us(TIMESTAMP '9999-12-31 23:59:59.999999')
        THEN make_timestamp(stamp_us) END AS moment,
    epoch_s, text AS message_text, valid_utf8
FROM messages
