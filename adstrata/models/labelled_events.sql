-- The dated impressions and clicks, labelled with whether they are clicks.
SELECT *, event_name = 'Click' AS label FROM silver
WHERE event_name IN ('Impression', 'Click') AND cleaning_time IS NOT NULL
