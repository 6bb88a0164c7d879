-- What the topic adds to silver once it is ingested and routed.
WITH bronze AS (SELECT 0 AS id, * FROM {{ingest_topic_to_bronze}})
SELECT event_name, advertiser, campaign, gender, income, location
FROM {{stream_route_bronze}}
WHERE target_table = 'silver'
