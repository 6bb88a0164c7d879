SELECT user_id,
       (SELECT count(*) FROM bronze WHERE user_id = spammer.user_id) AS bronze_deleted,
       (SELECT count(*) FROM silver WHERE user_id = spammer.user_id) AS silver_deleted,
       (SELECT count(*) FROM silver_nok WHERE user_id = spammer.user_id) AS silver_nok_deleted
FROM (
    SELECT DISTINCT user_id
    FROM silver
    WHERE event_name = 'Click' AND user_id IS NOT NULL AND cleaning_time IS NOT NULL
    GROUP BY user_id, cleaning_time
    HAVING count(*) >= 5
) AS spammer
