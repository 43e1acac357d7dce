-- The last call for every planned search of every run date, with the call log as the service.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY origin, destination, departure_date, run_date ORDER BY fetched_at, response_id
    ) AS attempts
    FROM classified_calls
)
SELECT origin, destination, departure_date, run_date, search_id, attempts::INTEGER AS attempts,
    coalesce(outcome, 'transient') AS outcome, response_id, body
FROM (SELECT *, unnest([1, 2, 3]) AS attempts FROM search_grid)
LEFT JOIN numbered USING (origin, destination, departure_date, run_date, attempts)
WHERE NOT retryable OR attempts = 3
QUALIFY row_number() OVER (
    PARTITION BY origin, destination, departure_date, run_date ORDER BY attempts
) = 1
