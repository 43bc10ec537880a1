-- uses: delivery_ledger
SELECT count(DISTINCT batch_no) AS batches, count(*) AS requests,
    ifnull(sum(n_records) FILTER (ok), 0)::BIGINT AS delivered,
    ifnull(sum(n_records) FILTER (attempt = 2 AND ok), 0)::BIGINT AS recovered,
    ifnull(sum(n_records) FILTER (attempt = 2 AND NOT ok), 0)::BIGINT AS failed
FROM delivery_ledger
