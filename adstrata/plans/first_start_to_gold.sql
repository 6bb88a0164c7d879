WITH silver AS {{silver_from_topic}}
SELECT * FROM {{refresh_gold}}
