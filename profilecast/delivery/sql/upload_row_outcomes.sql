-- uses: assign_batches, delivery_ledger
SELECT row_no, batch_no, CASE
    WHEN batch_no IS NULL THEN 'rejected'
    WHEN attempt = 1 THEN 'delivered'
    WHEN attempt = 2 THEN 'recovered'
    ELSE 'failed'
END AS outcome
FROM upload_rows
LEFT JOIN assign_batches USING (row_no)
LEFT JOIN (FROM delivery_ledger WHERE ok) USING (batch_no)
