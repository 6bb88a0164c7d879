SELECT advertiser, campaign, sum(part) AS credit, count(DISTINCT conversion_id) AS assisted_count
FROM (
    SELECT *, 1 / count(*) OVER (PARTITION BY conversion_id) AS part
    FROM {{conversion_touches}}
    WHERE campaign IS NOT NULL
)
GROUP BY ALL
