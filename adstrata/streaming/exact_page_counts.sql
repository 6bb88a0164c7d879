-- The counts that approx_heavy_pages estimates.
SELECT page_url, count(*) AS n FROM {{parsed_events}} WHERE page_url IS NOT NULL GROUP BY ALL
