-- Each user's campaigns and conversions with an advertiser, in order.
SELECT advertiser, list(if(event_name = 'Downstream Conversion', 'success', campaign::VARCHAR) ORDER BY step) AS p
FROM {{journey_steps}}
WHERE event_name = 'Downstream Conversion' OR event_name IN ('Impression', 'Click') AND campaign IS NOT NULL
GROUP BY advertiser, user_id
