WITH known AS (
    SELECT origin, destination FROM routes UNION SELECT origin, destination FROM flight_searches
),
listed AS (
    SELECT origin, destination, count(*) AS listings,
        (SELECT count(*) FROM flight_searches s
            WHERE s.origin = r.origin AND s.destination = r.destination) AS stored,
        (SELECT count(*) FROM known k
            WHERE k.origin || k.destination = r.origin || r.destination) AS namesakes
    FROM routes r
    GROUP BY origin, destination
)
SELECT origin, destination, problem, listings, stored
FROM listed, unnest([
    CASE WHEN listings > 1 THEN 'repeated' END,
    CASE WHEN length(origin) > 10 OR length(destination) > 10 THEN 'too_long' END,
    CASE WHEN NOT (origin SIMILAR TO '[A-Z0-9]+' AND destination SIMILAR TO '[A-Z0-9]+')
        THEN 'untidy_code' END,
    CASE WHEN origin = destination THEN 'same_airport' END,
    CASE WHEN namesakes > 1 THEN 'shared_id' END,
    CASE WHEN stored = 0 THEN 'never_stored' END
]) AS found(problem)
WHERE problem IS NOT NULL
