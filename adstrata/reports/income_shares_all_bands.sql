WITH bands AS (
    SELECT advertiser, unnest(['25k and below', '25k - 50k', '50k - 75k', '75k - 99k', '100k+']) AS income
    FROM (SELECT DISTINCT advertiser FROM silver WHERE advertiser IS NOT NULL)
), counted AS (
    SELECT advertiser, income, count(id) AS band_count
    FROM bands LEFT JOIN silver USING (advertiser, income)
    GROUP BY ALL
)
SELECT *, band_count / nullif(sum(band_count) OVER (PARTITION BY advertiser), 0) AS band_share,
       band_share / (nullif(sum(band_count) OVER (PARTITION BY income), 0) / sum(band_count) OVER ())
           AS audience_index
FROM counted
