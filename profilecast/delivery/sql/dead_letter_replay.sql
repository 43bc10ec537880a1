-- uses: assign_batches, attribute_records, dead_letters
SELECT batch_no, record_no, record
FROM assign_batches JOIN attribute_records USING (row_no) SEMI JOIN dead_letters USING (batch_no)
