WITH parsed AS (
    SELECT * FROM {{parsed_events}} WHERE user_id IS NOT NULL
), starts AS (
    SELECT DISTINCT user_id, msg_time AS session_start
    FROM parsed AS own
    WHERE NOT EXISTS (
        SELECT * FROM parsed
        WHERE user_id = own.user_id AND msg_time < own.msg_time AND msg_time >= own.msg_time - INTERVAL 30 MINUTE
    )
)
SELECT parsed.user_id, session_start, max(msg_time) AS session_end, count(*) AS row_count,
       count(*) FILTER (event_name = 'Impression') AS impression_count,
       count(*) FILTER (event_name = 'Click') AS click_count,
       count(*) FILTER (event_name = 'Downstream Conversion') AS conversion_count
FROM parsed
ASOF JOIN starts ON parsed.user_id = starts.user_id AND msg_time >= session_start
GROUP BY ALL
