SELECT watch_id, job, check_time, line_no, topic, msg_partition, newest_offset
FROM listing_entries
