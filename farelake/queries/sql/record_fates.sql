-- What loading the batches in ascending order does with each record.
WITH judged AS (
    SELECT *,
        record_id IN (SELECT record_id FROM raw_contract_violations) AS is_bad,
        batch_id IN (SELECT batch_id FROM raw_contract_violations) AS rejected
    FROM load_records
)
SELECT *,
    CASE WHEN rejected THEN 'rejected'
        WHEN search_id IN (SELECT search_id FROM flight_searches) THEN 'already_stored'
        WHEN row_number() OVER arrival > 1 THEN 'repeated'
        ELSE 'inserted' END AS fate
FROM judged
WINDOW arrival AS (PARTITION BY search_id, rejected ORDER BY batch_id, record_id)
