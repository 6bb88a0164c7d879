SELECT coalesce(try(decode(msg_key)), hex(msg_key)) AS sender,
       msg_key IS NOT NULL AND try(decode(msg_key)) IS NULL AS is_hex,
       count(*) AS delivery_count,
       count(*) FILTER (malformed) AS malformed_count,
       count(*) FILTER (NOT fits) AS overlong_count,
       count(*) FILTER (rejected) AS rejected_count,
       count(*) FILTER (fits AND NOT malformed AND NOT rejected) / count(*) AS sound_share,
       min(msg_time) AS first_sent,
       max(msg_time) AS last_sent
FROM (
    SELECT *, (gender = 'unknown' OR region = 'undefined' OR income = 'unknown') IS TRUE AS rejected,
           EXISTS (SELECT * FROM {{malformed_messages}}
                   WHERE msg_partition = sent.msg_partition AND msg_offset = sent.msg_offset) AS malformed
    FROM {{parsed_events}} AS sent
)
GROUP BY msg_key
