-- The clicks, labelled with whether a conversion follows within a day.
SELECT id, EXISTS (
    SELECT * FROM silver
    WHERE event_name = 'Downstream Conversion' AND user_id = click.user_id AND advertiser = click.advertiser
      AND cleaning_time BETWEEN click.cleaning_time AND click.cleaning_time + INTERVAL 24 HOUR) AS label,
    advertiser, cleaning_time
FROM silver AS click
WHERE event_name = 'Click' AND COLUMNS(['user_id', 'advertiser', 'cleaning_time']) IS NOT NULL
