SELECT *, row_count / sum(row_count) OVER (PARTITION BY advertiser) AS row_share
FROM (
    SELECT advertiser, (gender = 'unknown') IS TRUE AS unknown_gender,
           (region = 'undefined') IS TRUE AS undefined_region, (income = 'unknown') IS TRUE AS unknown_income,
           count(*) AS row_count
    FROM bronze
    GROUP BY ALL
)
