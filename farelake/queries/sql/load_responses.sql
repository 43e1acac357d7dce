-- Without pulled_at, which is the time of the load.
WITH candidates AS (
    SELECT md5(origin || destination || departure_date || run_date) AS search_id,
        origin, destination, departure_date, run_date, body AS raw_payload, response_id
    FROM classified_calls
    ANTI JOIN flight_searches USING (origin, destination, departure_date, run_date)
    WHERE outcome = 'ok' AND length(origin) <= 10 AND length(destination) <= 10
)
SELECT *
FROM candidates
ANTI JOIN flight_searches USING (search_id)
QUALIFY response_id = min(response_id) OVER (PARTITION BY search_id)
