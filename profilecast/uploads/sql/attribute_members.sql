-- Every member of every attribute record, as JSON text; null where the record lacks it.
-- uses: attribute_names, clean_upload_fields, parse_list_cells
WITH scalars AS (
    FROM (SELECT row_no, to_json(COLUMNS(* EXCLUDE (row_no)))::VARCHAR FROM clean_upload_fields)
    UNPIVOT (value FOR attribute IN (COLUMNS(* EXCLUDE (row_no))))
), slots AS (
    SELECT row_no, unnest(names) AS attribute, generate_subscripts(names, 1) AS place
    FROM (
        SELECT row_no, (SELECT list(attribute ORDER BY place) FROM attribute_names) AS names
        FROM clean_upload_fields
    )
)
SELECT * FROM slots
LEFT JOIN (FROM scalars UNION ALL SELECT row_no, attribute, parsed FROM parse_list_cells)
    USING (row_no, attribute)
