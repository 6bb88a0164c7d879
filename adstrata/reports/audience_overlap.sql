WITH members AS (
    SELECT advertiser, user_id, count(*) OVER (PARTITION BY advertiser) AS users
    FROM silver
    WHERE user_id IS NOT NULL
    GROUP BY advertiser, user_id
)
SELECT a.advertiser AS advertiser_a, b.advertiser AS advertiser_b, count(*) AS shared_users,
       a.users AS users_a, b.users AS users_b, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM members AS a
JOIN members AS b ON a.user_id = b.user_id AND a.advertiser < b.advertiser
GROUP BY a.advertiser, b.advertiser, a.users, b.users
