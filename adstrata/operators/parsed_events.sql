-- Every delivery with its decoded text, its typed fields, and whether all its texts fit into bronze.
WITH decoded AS (
    -- Invalid payloads are cut into the longest runs of bytes that could begin a character.
    SELECT *, coalesce(try(decode(msg_value)), array_to_string([
        coalesce(try(decode(unhex(run))), chr(65533))
        FOR run IN regexp_extract_all(hex(msg_value),
            '(?:C[2-9A-F]|D.)[89AB].'
            || '|(?:E0[AB]|ED[89]|E[1-9ABCEF][89AB]).(?:[89AB].)?'
            || '|(?:F0[9AB]|F48|F[1-3][89AB]).(?:[89AB].){0,2}'
            || '|..')
    ], '')) AS text
    FROM ad_events
), split AS (
    SELECT *, string_split(text, chr(9)) AS fields FROM decoded
), numbered AS (
    SELECT *, [
        CASE WHEN regexp_full_match(piece, '[[:space:]]*[+-]?([0-9]+|[0-9]*\.[0-9]*)[[:space:]]*')
            THEN regexp_extract(piece, '-') || '0' || regexp_extract(split_part(piece, '.', 1), '[0-9]+')
        END
        FOR piece IN list_concat([fields[1]], string_split(fields[4], ' '))
    ] AS numbers
    FROM split
)
SELECT msg_partition, msg_offset, msg_time, msg_key, msg_value, text, fields,
       try_cast(numbers[1] AS BIGINT) AS user_id,
       fields[2] AS event_name,
       fields[3] AS advertiser,
       try_cast(numbers[2] AS INTEGER) AS campaign,
       fields[5] AS gender,
       fields[6] AS income,
       fields[7] AS page_url,
       fields[8] AS region,
       fields[9] AS country,
       [try_cast(number AS INTEGER) FOR number IN numbers[2:]] AS campaigns,
       coalesce(list_max([length(fields[i]) FOR i IN [2, 3, 5, 6, 7, 8, 9]]), 0) <= 255 AS fits
FROM numbered
