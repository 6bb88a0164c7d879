WITH views AS (
    SELECT *, regexp_extract(page_url, '^[^?#]*') AS page FROM silver WHERE page_url IS NOT NULL
)
SELECT page,
       count(*) FILTER (event_name = 'Impression') AS impression_count,
       count(*) FILTER (event_name = 'Click') AS click_count,
       count(*) FILTER (event_name = 'Downstream Conversion') AS conversion_count,
       click_count / nullif(impression_count, 0) AS ctr,
       count(DISTINCT user_id) AS user_count,
       (SELECT advertiser FROM views WHERE page = own.page AND advertiser IS NOT NULL
        GROUP BY advertiser ORDER BY count(*) DESC, advertiser LIMIT 1) AS top_advertiser
FROM views AS own
GROUP BY page
