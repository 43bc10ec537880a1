-- The requests that the stand-in endpoint `FAILING` leads to.
-- uses: assign_batches
WITH batches AS (
    SELECT batch_no, count(*) AS n_records FROM assign_batches GROUP BY ALL
), requests AS (
    SELECT batch_no, 1 AS attempt, n_records, if(batch_no % 3 = 0, 500, 201) AS status FROM batches
    UNION ALL
    SELECT batch_no, 2, n_records, CASE batch_no % 12 WHEN 0 THEN NULL WHEN 6 THEN 200 ELSE 201 END
    FROM batches
    WHERE batch_no % 3 = 0
)
SELECT *, status IS NOT DISTINCT FROM 201 AS ok, CASE
    WHEN status IS NULL THEN 'TimeoutError: scripted timeout'
    WHEN status != 201 THEN 'HTTP ' || status || ': scripted fault'
END AS error
FROM requests
