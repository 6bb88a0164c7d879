SELECT * FROM {{first_start_to_gold}}
