WITH counted AS (
    SELECT * FROM silver
    WHERE COLUMNS(['user_id', 'cleaning_time', 'gender', 'income', 'location']) IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY user_id, cleaning_time)
), changes AS (
    SELECT * FROM counted
    QUALIFY [gender, income, location]
        IS DISTINCT FROM lag([gender, income, location]) OVER (PARTITION BY user_id ORDER BY cleaning_time)
)
SELECT user_id, (row_number() OVER in_time)::INTEGER AS version_number, gender, income, location,
       cleaning_time AS valid_from, lead(cleaning_time) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY user_id ORDER BY cleaning_time)
