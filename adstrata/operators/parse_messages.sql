SELECT msg_partition, msg_offset, user_id, event_name, advertiser, campaign, gender, income, page_url,
       region, country
FROM {{parsed_events}}
