-- uses: logged_events
WITH members AS (
    SELECT *, unnest(list_distinct(json_keys(properties))) AS property
    FROM logged_events
    WHERE event_type IS NOT NULL
), typed AS (
    SELECT *, '/' || replace(replace(property, '~', '~0'), '/', '~1') AS pointer,
        lower(json_type(properties, pointer)) AS type
    FROM members
)
SELECT source_table, event_type, property,
    CASE WHEN type = 'varchar' THEN 'string'
        WHEN type IN ('bigint', 'ubigint', 'double') THEN 'number'
        ELSE type END AS json_type,
    count(*) AS n_rows, min(received_at::DATE) AS first_seen, max(received_at::DATE) AS last_seen
FROM typed
GROUP BY ALL
