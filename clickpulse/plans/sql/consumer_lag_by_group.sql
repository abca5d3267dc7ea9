-- Per saved group offset: partition offset range, whether it is usable, and messages left.
WITH r AS (
  SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
  FROM topic_messages GROUP BY 1
), c AS (
  SELECT o.group_id, o.msg_partition, o.committed_offset, r.first_offset, r.last_offset,
         coalesce(o.committed_offset BETWEEN r.first_offset AND r.last_offset + 1, false) AS in_range
  FROM committed_offsets o LEFT JOIN r USING (msg_partition)
)
SELECT group_id, msg_partition, committed_offset, first_offset, last_offset, in_range,
       CASE WHEN in_range THEN (SELECT count(*) FROM topic_messages t
                                WHERE t.msg_partition = c.msg_partition
                                  AND t.msg_offset >= c.committed_offset)
            ELSE 0 END AS lag
FROM c
