WITH cut AS (
    -- The position of the last separator, or null without one.
    SELECT *, list_max([i FOR i IN range(1, length(location)) IF location[i:i + 2] = ' - ']) AS last_cut
    FROM silver
)
SELECT id, user_id, event_name, advertiser, campaign, gender, income, page_url,
       coalesce(left(location, last_cut - 1) || '-' || location[last_cut + 3:], location) AS location,
       CASE
           WHEN coalesce(translate(trim(gender, ' '), 'UNKOW', 'unkow'), '') IN ('', 'unknown') THEN 'gender'
           WHEN coalesce(translate(trim(income, ' '), 'UNKOW', 'unkow'), '') IN ('', 'unknown') THEN 'income'
           WHEN translate(trim(coalesce(left(location, last_cut - 1), location, ''), ' '), 'UNDEFI', 'undefi')
                    IN ('', 'undefined') THEN 'location'
       END AS reason
FROM cut
WHERE reason IS NOT NULL
