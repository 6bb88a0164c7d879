SELECT (SELECT coalesce(max(id), 0) FROM bronze)
           + row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset) AS id,
       msg_partition, msg_offset, user_id, event_name, advertiser, campaign, gender, income, page_url,
       region, country
FROM (SELECT DISTINCT ON (msg_partition, msg_offset) * FROM {{parsed_events}})
WHERE fits
