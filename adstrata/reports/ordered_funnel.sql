WITH steps AS {{journey_steps}},
viewed AS (
    SELECT user_id, advertiser, min(step) AS reached FROM steps WHERE event_name = 'Impression' GROUP BY ALL
), clicked AS (
    SELECT user_id, advertiser, min(step) AS reached
    FROM steps JOIN viewed USING (user_id, advertiser)
    WHERE event_name = 'Click' AND step > viewed.reached
    GROUP BY ALL
), converted AS (
    SELECT user_id, advertiser, min(step) AS reached
    FROM steps JOIN clicked USING (user_id, advertiser)
    WHERE event_name = 'Downstream Conversion' AND step > clicked.reached
    GROUP BY ALL
)
SELECT advertiser, count(*) AS viewed_users, count(clicked.reached) AS clicked_users,
       count(converted.reached) AS converted_users, clicked_users / viewed_users AS click_step_rate,
       converted_users / nullif(clicked_users, 0) AS conversion_step_rate
FROM viewed
LEFT JOIN clicked USING (user_id, advertiser)
LEFT JOIN converted USING (user_id, advertiser)
GROUP BY advertiser
