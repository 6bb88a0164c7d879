SELECT DISTINCT msg_partition, msg_offset, field_name, length(field_value)::INTEGER AS char_count
FROM {{parse_messages}}
UNPIVOT (field_value FOR field_name IN (event_name, advertiser, gender, income, page_url, region, country))
WHERE char_count > 255
