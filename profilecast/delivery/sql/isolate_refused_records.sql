-- uses: assign_batches, phone_warnings
WITH RECURSIVE requests(batch_no, bad, low, high, depth) AS (
    SELECT batch_no, list(record_no) FILTER (phone IS NOT NULL), 1, max(record_no), 1
    FROM assign_batches LEFT JOIN phone_warnings USING (row_no)
    GROUP BY batch_no
    UNION ALL
    SELECT batch_no, bad,
        unnest([low, (low + high) // 2 + 1]), unnest([(low + high) // 2, high]), depth + 1
    FROM requests
    WHERE low < high AND list_has_any(bad, generate_series(low, high))
)
SELECT row_no, batch_no, max(depth) AS n_requests,
    row_no NOT IN (SELECT row_no FROM phone_warnings) AS delivered
FROM assign_batches JOIN requests USING (batch_no)
WHERE record_no BETWEEN low AND high
GROUP BY row_no, batch_no
