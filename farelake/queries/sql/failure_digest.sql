WITH resolved AS (
    SELECT origin, destination, departure_date, run_date, true AS has_data FROM flight_searches
    UNION
    SELECT origin, destination, departure_date, run_date, true
    FROM classified_calls WHERE outcome = 'ok'
)
SELECT run_date, outcome, detail,
    count(*) AS calls,
    count(DISTINCT (origin, destination, departure_date)) AS searches,
    count(DISTINCT (origin, destination, departure_date)) FILTER (has_data IS NULL) AS unresolved,
    min(fetched_at) AS first_at,
    max(fetched_at) AS last_at
FROM classified_calls
LEFT JOIN resolved USING (origin, destination, departure_date, run_date)
WHERE outcome <> 'ok'
GROUP BY ALL
