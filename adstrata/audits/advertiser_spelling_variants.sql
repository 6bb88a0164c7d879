SELECT advertiser, row_count,
       first_value(advertiser) OVER (alike ORDER BY row_count DESC, advertiser) AS main_spelling,
       (sum(row_count) OVER alike)::BIGINT AS group_row_count
FROM (SELECT advertiser, count(*) AS row_count FROM silver WHERE advertiser IS NOT NULL GROUP BY ALL)
WINDOW alike AS (PARTITION BY regexp_replace(trim(lower(nfc_normalize(advertiser)), ' '), ' +', ' ', 'g'))
QUALIFY count(*) OVER alike > 1
