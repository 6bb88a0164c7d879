-- The delays whose quantiles approx_conversion_delay estimates.
SELECT advertiser, list_sort(list((epoch_us(sale.ingestion_time) - epoch_us(click.clicked)) / 1e6)) AS delays
FROM (SELECT * FROM {{journey_steps}} WHERE event_name = 'Downstream Conversion') AS sale,
     LATERAL (SELECT max(ingestion_time) AS clicked FROM bronze
              WHERE event_name = 'Click' AND user_id = sale.user_id AND advertiser = sale.advertiser
                AND ingestion_time <= sale.ingestion_time) AS click
WHERE clicked IS NOT NULL GROUP BY ALL
