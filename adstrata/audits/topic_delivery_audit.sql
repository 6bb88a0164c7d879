WITH messages AS (
    SELECT msg_partition, msg_offset, count(*) AS deliveries,
           msg_offset - lag(msg_offset) OVER by_offset > 1 AS after_gap,
           (epoch_us(max(msg_time) OVER by_offset) - epoch_us(msg_time)) / 1e6 AS lateness
    FROM ad_events
    GROUP BY msg_partition, msg_offset, msg_time
    WINDOW by_offset AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT msg_partition, count(*) AS message_count, (sum(deliveries) - count(*))::BIGINT AS redelivered_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_count,
       count(*) FILTER (after_gap) AS gap_count, count(*) FILTER (lateness > 600) AS late_count,
       max(lateness) AS max_late_seconds
FROM messages
GROUP BY msg_partition
