WITH replies AS (
    SELECT origin, destination, departure_date, run_date, bool_or(outcome = 'ok') AS any_ok
    FROM classified_calls
    GROUP BY ALL
)
SELECT run_date,
    count(*) AS planned,
    count(raw_payload) AS "stored",
    count(*) FILTER (raw_payload IS NULL AND any_ok) AS answered,
    count(*) FILTER (raw_payload IS NULL AND NOT any_ok) AS failing,
    count(*) FILTER (raw_payload IS NULL AND any_ok IS NULL) AS waiting
FROM search_grid
LEFT JOIN flight_searches USING (origin, destination, departure_date, run_date)
LEFT JOIN replies USING (origin, destination, departure_date, run_date)
GROUP BY run_date
