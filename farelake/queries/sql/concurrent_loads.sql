-- Without record_id, which depends on the loader that wins.
SELECT search_id, 1::BIGINT AS copies, record_id IS NULL AS was_stored
FROM load_batches
