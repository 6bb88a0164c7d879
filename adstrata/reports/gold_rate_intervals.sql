WITH counters AS {{gold_counters}}, fractions(advertiser, metric, numerator, denominator) AS (
    SELECT advertiser, 'ctr', click_count, impression_count FROM counters
    UNION ALL SELECT advertiser, 'conversion_rate', conversion_count, impression_count FROM counters
    UNION ALL SELECT advertiser, 'conversion_click_rate', conversion_count, click_count FROM counters
)
SELECT * EXCLUDE (z), numerator / denominator AS rate,
       pow(sqrt(numerator + z * z / 4) - z / 2, 2) / denominator AS lower_bound,
       pow(sqrt(numerator + z * z / 4) + z / 2, 2) / denominator AS upper_bound
FROM (SELECT *, 1.959963984540054::DOUBLE AS z FROM fractions)
WHERE denominator > 0
