SELECT topic, partition_id, msg_offset, sent_at, reason, payload
FROM decoded_messages
WHERE reason IS NOT NULL
