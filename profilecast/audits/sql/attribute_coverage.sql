-- uses: attribute_names, attribute_members
SELECT attribute, count(value) AS n_present, count(row_no) - count(value) AS n_absent,
    count(*) FILTER (value IN ('[]', '"{}"')) AS n_empty, count(DISTINCT value) AS n_distinct
FROM attribute_names LEFT JOIN attribute_members USING (attribute)
GROUP BY attribute
