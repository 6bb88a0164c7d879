WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER along AS last_line,
        [content, lead(content) OVER along, lead(content, 2) OVER along] AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines) WHERE content <> ''
    WINDOW along AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM windows WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), judged AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY number) AS opens
    FROM (
        SELECT *, EXISTS (FROM later WHERE doc_id = lines.doc_id AND number BETWEEN first_line AND last_line) AS removed
        FROM lines
    )
)
SELECT doc_id,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), ''), NULL) AS text,
    count(*) FILTER (removed)::INTEGER AS removed_lines, count(*) FILTER (opens)::INTEGER AS removed_spans
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
