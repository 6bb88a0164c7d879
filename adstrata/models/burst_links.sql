-- The users and pages that a burst of clicks links.
SELECT user_id, page_url FROM silver
WHERE event_name = 'Click' AND COLUMNS(['user_id', 'page_url', 'cleaning_time']) IS NOT NULL
GROUP BY user_id, page_url, cleaning_time HAVING count(*) >= 3
