-- uses: upload_cells
WITH cells AS (
    UNPIVOT upload_cells ON applied_business, in_progress_business, completed_business
    INTO NAME attribute VALUE cell
), branches AS (
    -- DuckDB by itself also takes trailing commas, NaN and Infinity as JSON.
    SELECT *, CASE
        WHEN cell[1] != '[' THEN 'scalar'
        WHEN json_valid(cell) AND NOT regexp_matches(
            regexp_replace(cell, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
        ) THEN 'json'
        ELSE 'fallback'
    END AS branch
    FROM cells
)
SELECT row_no, attribute, branch, CASE
    WHEN branch = 'scalar' THEN to_json(cell)::VARCHAR
    WHEN branch = 'json' THEN json(cell)::VARCHAR
    WHEN trim(cell, '[]') = '' THEN '[]'
    ELSE to_json(list_transform(
        string_split(trim(cell, '[]'), ','),
        lambda item: trim(
            regexp_replace(item, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'),
            '"'''
        )
    ))::VARCHAR
END AS parsed
FROM branches
