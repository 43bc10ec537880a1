-- uses: assign_batches, delivery_ledger
SELECT batch_no, n_records, row_no AS first_row_no,
    max(attempt) AS attempts, bool_or(ok) AS delivered
FROM delivery_ledger JOIN assign_batches USING (batch_no)
WHERE record_no = 1
GROUP BY ALL
