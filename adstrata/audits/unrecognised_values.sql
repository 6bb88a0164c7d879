SELECT field_name, field_value, count(*) AS row_count, count(DISTINCT advertiser) AS advertiser_count,
       min(cleaning_time) AS first_seen, max(cleaning_time) AS last_seen
FROM silver UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (event_name, gender, income))
WHERE CASE field_name
          WHEN 'event_name' THEN field_value IN ('Impression', 'Click', 'Downstream Conversion')
          WHEN 'gender' THEN field_value IN ('Male', 'Female')
          ELSE field_value IN ('25k and below', '25k - 50k', '50k - 75k', '75k - 99k', '100k+')
      END IS NOT TRUE
GROUP BY ALL
