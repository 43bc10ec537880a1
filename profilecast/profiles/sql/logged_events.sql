-- The rows of both event logs, with `properties` null unless they are strictly valid JSON.
-- DuckDB by itself also takes trailing commas, NaN and Infinity.
SELECT *,
    CASE WHEN json_valid(event_properties) AND NOT regexp_matches(
        regexp_replace(event_properties, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
    ) THEN event_properties END AS properties
FROM (
    SELECT 'events_a' AS source_table, * FROM events_a
    UNION ALL
    SELECT 'events_b', * FROM events_b
)
