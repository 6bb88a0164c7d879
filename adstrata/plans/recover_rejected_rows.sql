WITH donors AS (
    SELECT DISTINCT ON (user_id) *
    FROM silver
    WHERE gender IN ('Male', 'Female') AND location IS NOT NULL
      AND income IN ('25k and below', '25k - 50k', '50k - 75k', '75k - 99k', '100k+')
    ORDER BY id DESC
)
SELECT r.id, r.user_id, r.event_name, r.advertiser, r.campaign,
       if(r.gender = 'unknown', d.gender, r.gender) AS gender,
       if(r.income = 'unknown', d.income, r.income) AS income,
       r.page_url,
       CASE WHEN r.location IS NULL OR r.location LIKE 'undefined-%' THEN d.location
            ELSE regexp_replace(r.location, '-([^-]*)$', ' - \1') END AS location,
       d.id AS donor_id
FROM silver_nok AS r
JOIN donors AS d USING (user_id)
WHERE r.id NOT IN (SELECT id FROM silver)
