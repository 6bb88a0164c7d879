SELECT * FROM {{refresh_gold}}
