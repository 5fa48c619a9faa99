SELECT reader_name, saved AS saved_offset, newest AS newest_offset,
       CASE WHEN saved > newest THEN 'clamp' WHEN saved = -1 THEN 'insert' ELSE 'keep' END AS decision,
       CASE WHEN saved > newest THEN newest WHEN saved = -1 THEN if(newest = -1, 0, newest)
            ELSE saved END AS start_offset
FROM (
    SELECT reader_name, coalesce(saved_offset, -1) AS saved, coalesce(end_offset, -1) AS newest
    FROM saved_offsets
    FULL JOIN reader_partitions USING (reader_name)
)
