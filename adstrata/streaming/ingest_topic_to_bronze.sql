-- The ids are only required to be unique, so they are left out.
SELECT user_id, event_name, advertiser, campaign, gender, income, page_url, region, country,
       false AS processed
FROM {{parsed_events}}
WHERE fits
