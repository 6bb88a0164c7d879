SELECT user_id, advertiser, msg_time::DATE AS event_date, count(*) AS impression_count,
       list(msg_time ORDER BY msg_time)[4] AS breach_time
FROM {{parsed_events}}
WHERE event_name = 'Impression' AND user_id IS NOT NULL AND advertiser IS NOT NULL
GROUP BY ALL
HAVING count(*) > 3
