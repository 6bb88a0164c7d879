WITH expected AS (
    SELECT id, target_table, user_id, event_name, advertiser, campaign, gender, income, page_url, location
    FROM {{judged_bronze}} WHERE processed AND coalesce(length(location), 0) <= 255
), stored AS (
    SELECT id, 'silver' AS target_table, * EXCLUDE (id, cleaning_time, processed) FROM silver
    UNION ALL SELECT id, 'silver_nok', * EXCLUDE (id, cleaning_time, processed) FROM silver_nok
)
SELECT id, target_table,
       if(EXISTS (FROM stored WHERE id = wanted.id AND target_table = wanted.target_table), 'updated', 'inserted')
           AS repair_action,
       * EXCLUDE (id, target_table)
FROM (FROM expected EXCEPT FROM stored) AS wanted
UNION ALL
SELECT id, target_table, 'deleted', * EXCLUDE (id, target_table)
FROM stored WHERE EXISTS (FROM expected WHERE id = stored.id AND target_table <> stored.target_table)
