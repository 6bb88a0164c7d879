WITH history AS (
    SELECT user_id, advertiser FROM bronze
    UNION SELECT user_id, advertiser FROM silver
    UNION SELECT user_id, advertiser FROM silver_nok
)
SELECT advertiser, user_id, min(msg_time) AS first_seen, count(*) AS row_count,
       EXISTS (SELECT * FROM history WHERE user_id = live.user_id) AS known_user
FROM {{parsed_events}} AS live
ANTI JOIN history USING (user_id, advertiser)
WHERE user_id IS NOT NULL AND advertiser IS NOT NULL
GROUP BY advertiser, user_id
