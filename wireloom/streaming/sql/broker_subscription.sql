SELECT reader, topic, msg_partition, saved_offset, resumed, start_offset, end_offset, messages
FROM resume_points
