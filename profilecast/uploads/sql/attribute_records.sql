-- The JSON record of every row that has an identifier.
-- uses: attribute_members
SELECT row_no,
    '{' || string_agg('"' || attribute || '":' || value, ',' ORDER BY place) || '}' AS record
FROM attribute_members
GROUP BY row_no
