WITH renamed AS (
    SELECT silver.* REPLACE (coalesce(main_spelling, silver.advertiser) AS advertiser)
    FROM silver LEFT JOIN {{advertiser_spelling_variants}} USING (advertiser)
)
SELECT * FROM (WITH silver AS (SELECT * FROM renamed) SELECT * FROM {{refresh_gold}})
