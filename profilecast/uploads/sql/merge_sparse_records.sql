-- uses: clean_upload_fields, attribute_members
WITH latest AS (
    SELECT if(external_id IS NULL, 'email', 'external_id') AS id_kind,
        coalesce(external_id, email) AS identifier, attribute, place,
        arg_max(value, row_no) FILTER (value IS NOT NULL) AS value,
        count(*) AS n_records, max(row_no) AS last_row_no
    FROM clean_upload_fields JOIN attribute_members USING (row_no)
    GROUP BY ALL
)
SELECT id_kind, identifier,
    '{' || string_agg('"' || attribute || '":' || value, ',' ORDER BY place) || '}' AS record,
    n_records, last_row_no
FROM latest
GROUP BY ALL
