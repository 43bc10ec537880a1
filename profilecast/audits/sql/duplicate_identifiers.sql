-- uses: clean_upload_fields, attribute_records
SELECT id_kind, identifier, count(*) AS n_records, count(DISTINCT record) AS n_variants,
    min(row_no) AS first_row_no, max(row_no) AS last_row_no,
    count(DISTINCT is_marketing) = 2 AS consent_conflict
FROM (UNPIVOT clean_upload_fields ON external_id, email INTO NAME id_kind VALUE identifier)
JOIN attribute_records USING (row_no)
GROUP BY ALL
HAVING n_records > 1
