WITH parsed AS {{parsed_events}}
SELECT DISTINCT msg_partition, msg_offset, user_id, advertiser, campaign, msg_time AS click_time,
       (SELECT max(msg_time) FROM parsed
        WHERE event_name = 'Impression' AND user_id = click.user_id AND advertiser = click.advertiser
          AND campaign = click.campaign
          AND msg_time BETWEEN click.msg_time - INTERVAL 30 MINUTE AND click.msg_time) AS impression_time
FROM parsed AS click
WHERE event_name = 'Click'
