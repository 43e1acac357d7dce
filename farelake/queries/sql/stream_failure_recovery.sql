SELECT failure.response_id, failure.outcome, failure.fetched_at AS failed_at,
    success.response_id AS recovered_by, success.fetched_at AS recovered_at
FROM classified_calls failure
LEFT JOIN (FROM classified_calls WHERE outcome = 'ok') success
    ON success.origin = failure.origin AND success.destination = failure.destination
    AND success.departure_date = failure.departure_date AND success.run_date = failure.run_date
    AND epoch_us(success.fetched_at) - epoch_us(failure.fetched_at) BETWEEN 1 AND 3600000000
WHERE failure.outcome <> 'ok'
QUALIFY row_number() OVER (
    PARTITION BY failure.response_id ORDER BY success.fetched_at, success.response_id
) = 1
