-- Each impression with the page that the user came from, or its own page if they came from none.
SELECT if(ingestion_time <= lag(ingestion_time) OVER visit + INTERVAL 30 MINUTE,
          lag(page_url) OVER visit, page_url) AS source, page_url
FROM bronze WHERE event_name = 'Impression' AND COLUMNS(['user_id', 'page_url', 'ingestion_time']) IS NOT NULL
WINDOW visit AS (PARTITION BY user_id ORDER BY ingestion_time, id)
