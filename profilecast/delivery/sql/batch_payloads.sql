-- uses: assign_batches, attribute_records
SELECT batch_no, count(*) AS n_records,
    '{"attributes":[' || string_agg(record, ',' ORDER BY row_no) || ']}' AS body
FROM assign_batches JOIN attribute_records USING (row_no)
GROUP BY batch_no
