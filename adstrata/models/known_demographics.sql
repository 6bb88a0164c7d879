-- Each user's commonest valid gender and income.
WITH stated AS (
    SELECT user_id, field, count(*) AS n,
           if(value IN ('Male', 'Female', '25k and below', '25k - 50k', '50k - 75k', '75k - 99k', '100k+'),
              value, NULL) AS value
    FROM (FROM silver UNION ALL FROM silver_nok) UNPIVOT INCLUDE NULLS (value FOR field IN (gender, income))
    WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT user_id, field, first(value ORDER BY value IS NULL, n DESC, value) AS known FROM stated GROUP BY ALL
