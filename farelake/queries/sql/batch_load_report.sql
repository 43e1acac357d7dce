SELECT batch_id,
    count(*) AS submitted,
    count(*) FILTER (is_bad) AS bad_records,
    rejected,
    count(*) FILTER (fate = 'inserted') AS inserted,
    count(*) FILTER (fate = 'already_stored') AS already_stored,
    count(*) FILTER (fate = 'repeated') AS repeated
FROM record_fates
GROUP BY ALL
