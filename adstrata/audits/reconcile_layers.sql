WITH targets AS (
    SELECT 'silver' AS target_table, * FROM silver UNION ALL SELECT 'silver_nok', * FROM silver_nok
), checked AS (
    SELECT b.id, b.target_table AS expected_table,
           CASE
               WHEN t.id IS NULL THEN 'missing'
               WHEN count(*) OVER (PARTITION BY b.id) > 1 THEN 'in_both'
               WHEN t.target_table <> b.target_table THEN 'wrong_table'
               WHEN (b.user_id, b.event_name, b.advertiser, b.campaign, b.gender, b.income, b.page_url, b.location)
                   IS DISTINCT FROM
                    (t.user_id, t.event_name, t.advertiser, t.campaign, t.gender, t.income, t.page_url, t.location)
                   THEN 'changed'
           END AS finding
    FROM {{judged_bronze}} AS b
    LEFT JOIN targets AS t ON b.id = t.id
    WHERE b.processed
)
SELECT DISTINCT * FROM checked WHERE finding IS NOT NULL
