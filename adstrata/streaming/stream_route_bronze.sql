SELECT id, target_table, user_id, event_name, advertiser, campaign, gender, income, page_url, location
FROM {{judged_bronze}}
WHERE NOT processed AND coalesce(length(location), 0) <= 255
