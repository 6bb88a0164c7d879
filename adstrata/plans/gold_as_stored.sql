SELECT * REPLACE (
    regexp_replace(income_25k_50k_rate::VARCHAR, '\.0$', '') AS income_25k_50k_rate,
    regexp_replace(income_25k_below_rate::VARCHAR, '\.0$', '') AS income_25k_below_rate,
    regexp_replace(income_50k_75k_rate::VARCHAR, '\.0$', '') AS income_50k_75k_rate
)
FROM {{refresh_gold}}
