WITH stored_routes AS (
    SELECT origin, destination,
        count(*) AS searches,
        count(*) FILTER (search_id NOT IN (SELECT search_id FROM staged_offers)) AS empty,
        count(*) FILTER (epoch(pulled_at) >= epoch(run_date + 1)) AS late,
        min(run_date) AS first_run_date,
        max(run_date) AS last_run_date
    FROM flight_searches
    GROUP BY ALL
),
all_routes AS (
    SELECT *
    FROM stored_routes
    FULL JOIN (SELECT DISTINCT *, true AS listed FROM routes) USING (origin, destination)
)
SELECT origin, destination, listed IS NOT NULL AS is_listed, coalesce(searches, 0) AS "stored",
    coalesce(empty, 0) AS empty_searches, coalesce(late, 0) AS loaded_late,
    (
        SELECT count(*) FROM pending_searches due
        WHERE due.origin = route.origin AND due.destination = route.destination
            AND due.run_date >= coalesce(route.first_run_date, due.run_date)
    ) AS missing,
    first_run_date, last_run_date
FROM all_routes route
