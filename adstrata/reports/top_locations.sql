SELECT advertiser, location, count(*) AS row_count,
       (rank() OVER (PARTITION BY advertiser ORDER BY count(*) DESC))::INTEGER AS location_rank,
       count(*) / sum(count(*)) OVER (PARTITION BY advertiser) AS location_share
FROM silver
WHERE advertiser IS NOT NULL AND location IS NOT NULL
GROUP BY advertiser, location
QUALIFY location_rank <= 5
