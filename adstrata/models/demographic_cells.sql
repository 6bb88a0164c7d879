-- The counts that raking weights.
SELECT advertiser, gender, income, count(*) AS n FROM silver
WHERE advertiser IS NOT NULL AND gender IN ('Male', 'Female')
  AND income IN ('25k and below', '25k - 50k', '50k - 75k', '75k - 99k', '100k+')
GROUP BY ALL
