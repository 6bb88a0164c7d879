SELECT advertiser, listed AS campaign, count(*) AS listed_count, count(*) FILTER (listed = kept) AS first_count,
       count(*) FILTER (event_name = 'Impression') AS impression_count,
       count(*) FILTER (event_name = 'Click') AS click_count,
       click_count / nullif(impression_count, 0) AS ctr
FROM (SELECT advertiser, event_name, campaign AS kept, unnest(list_distinct(campaigns)) AS listed FROM {{parsed_events}})
WHERE listed IS NOT NULL
GROUP BY advertiser, listed
