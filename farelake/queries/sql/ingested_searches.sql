-- The rows that an ingest of every run date adds to the raw table.
WITH fetched AS (
    SELECT *
    FROM fetch_results
    ANTI JOIN flight_searches USING (origin, destination, departure_date, run_date)
    WHERE outcome = 'ok'
    QUALIFY max(greatest(length(origin), length(destination))) OVER (PARTITION BY run_date) <= 10
)
SELECT search_id, origin, destination, departure_date, run_date, body AS raw_payload
FROM fetched
ANTI JOIN flight_searches USING (search_id)
QUALIFY response_id = min(response_id) OVER (PARTITION BY search_id)
