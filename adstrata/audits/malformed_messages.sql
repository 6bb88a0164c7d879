SELECT DISTINCT msg_partition, msg_offset, fault, len(fields)::INTEGER AS field_count
FROM (
    SELECT *, unnest([
        if(msg_value IS NULL, 'null_value', NULL),
        if(encode(text) <> msg_value, 'bad_utf8', NULL),
        if(len(fields) < 9, 'too_few_fields', NULL),
        if(len(fields) > 9, 'too_many_fields', NULL),
        if(len(fields) >= 1 AND user_id IS NULL, 'bad_user_id', NULL),
        if(len(fields) >= 4 AND campaign IS NULL, 'bad_campaign', NULL)
    ]) AS fault
    FROM {{parsed_events}}
)
WHERE fault IS NOT NULL
