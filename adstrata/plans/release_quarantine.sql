SELECT msg_partition, msg_offset,
       list_max([length(t) FOR t IN [event_name, advertiser, gender, income, page_url, region, country]]) <= 255
           AS released,
       user_id, event_name, advertiser, campaign, gender, income, page_url, region, country
FROM (
    SELECT * REPLACE (if(length(page_url) > 255, regexp_extract(page_url, '^[^?#]*'), page_url) AS page_url)
    FROM {{parsed_events}} WHERE NOT fits
)
