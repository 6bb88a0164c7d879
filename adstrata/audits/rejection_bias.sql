SELECT advertiser, count(*) FILTER (clean) AS clean_count, count(*) FILTER (NOT clean) AS rejected_count,
       rejected_count / count(*) AS reject_rate,
       count(*) FILTER (clean AND click) / nullif(count(*) FILTER (clean AND shown), 0) AS clean_ctr,
       count(*) FILTER (NOT clean AND click) / nullif(count(*) FILTER (NOT clean AND shown), 0) AS rejected_ctr,
       count(*) FILTER (click) / nullif(count(*) FILTER (shown), 0) AS overall_ctr,
       clean_ctr / nullif(overall_ctr, 0) AS ctr_bias
FROM (
    SELECT advertiser, clean, event_name = 'Click' AS click, event_name = 'Impression' AS shown
    FROM (SELECT *, true AS clean FROM silver UNION ALL SELECT *, false FROM silver_nok)
)
GROUP BY advertiser
