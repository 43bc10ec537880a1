-- uses: clean_upload_fields
WITH RECURSIVE identifiers AS (
    UNPIVOT (SELECT row_no, external_id, email FROM clean_upload_fields) ON external_id, email
), links AS (
    SELECT a.row_no AS here, b.row_no AS there
    FROM identifiers AS a JOIN identifiers AS b USING (name, value)
), reached(row_no, other) AS (
    SELECT row_no, row_no FROM clean_upload_fields
    UNION
    SELECT row_no, there FROM reached JOIN links ON other = here
)
SELECT own.row_no, min(other) AS group_row_no, count(*) AS n_rows,
    count(DISTINCT member.external_id) AS n_external_ids,
    ifnull(own.external_id, if(n_external_ids = 1, max(member.external_id), NULL)) AS resolved_id
FROM clean_upload_fields AS own
JOIN reached ON reached.row_no = own.row_no
JOIN clean_upload_fields AS member ON member.row_no = other
GROUP BY own.row_no, own.external_id
