SELECT DISTINCT ON (msg_time, msg_value)
       msg_time, user_id, event_name, advertiser, campaign, gender, income, page_url, region, country
FROM {{parsed_events}}
