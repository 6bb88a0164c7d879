-- The site section of each row that has a user and a section.
SELECT user_id, split_part(page_url, '/', 2) AS section FROM silver
WHERE user_id IS NOT NULL AND page_url LIKE '/%/%'
