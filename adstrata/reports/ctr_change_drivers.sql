WITH weekly AS (
    SELECT *, shown / total AS share, clicked / nullif(shown, 0) AS rate, clicked / total AS part
    FROM (
        SELECT advertiser, date_trunc('week', cleaning_time)::DATE AS week_start, campaign,
               count(*) FILTER (event_name = 'Impression') AS shown, count(*) FILTER (event_name = 'Click') AS clicked,
               sum(shown) OVER (PARTITION BY advertiser, week_start) AS total
        FROM silver
        WHERE event_name IN ('Impression', 'Click') AND advertiser IS NOT NULL AND cleaning_time IS NOT NULL
        GROUP BY advertiser, week_start, campaign
    )
    WHERE total > 0
), earlier AS (
    SELECT * REPLACE (week_start + 7 AS week_start) FROM weekly
)
SELECT coalesce(a.advertiser, b.advertiser) AS advertiser, coalesce(a.week_start, b.week_start) AS week_start,
       coalesce(a.campaign, b.campaign) AS campaign,
       coalesce(b.part, 0) - coalesce(a.part, 0) AS total_effect,
       coalesce((b.rate - a.rate) * (a.share + b.share) / 2, 0) AS rate_effect,
       coalesce((b.share - a.share) * (a.rate + b.rate) / 2, total_effect) AS mix_effect
FROM (FROM earlier SEMI JOIN weekly USING (advertiser, week_start)) AS a
FULL JOIN (FROM weekly SEMI JOIN earlier USING (advertiser, week_start)) AS b
    ON a.advertiser = b.advertiser AND a.week_start = b.week_start AND a.campaign IS NOT DISTINCT FROM b.campaign
