WITH shares AS (
    SELECT day, field_name, value, count(*) / sum(count(*)) OVER (PARTITION BY day, field_name) AS share
    FROM (SELECT *, ingestion_time::DATE AS day FROM bronze WHERE ingestion_time IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (event_name, advertiser, gender, income, region, country))
    GROUP BY day, field_name, value
), changes AS (
    SELECT coalesce(later.day, earlier.day + 1) AS ingestion_date,
           coalesce(later.field_name, earlier.field_name) AS field_name,
           coalesce(later.value, earlier.value) AS value,
           coalesce(earlier.share, 0) AS previous_share,
           coalesce(later.share, 0) AS share
    FROM shares AS later
    FULL JOIN shares AS earlier
        ON later.day = earlier.day + 1 AND later.field_name = earlier.field_name
        AND later.value IS NOT DISTINCT FROM earlier.value
)
SELECT ingestion_date, field_name, sum(abs(share - previous_share)) OVER field / 2 AS drift,
       value AS rising_value, previous_share, share
FROM changes
WHERE ingestion_date IN (SELECT day FROM shares INTERSECT SELECT day + 1 FROM shares)
WINDOW field AS (PARTITION BY ingestion_date, field_name)
QUALIFY row_number() OVER (field ORDER BY previous_share - share, value NULLS FIRST) = 1
