WITH RECURSIVE links AS (
    SELECT origin, destination FROM routes UNION SELECT origin, destination FROM flight_searches
),
neighbours AS (
    SELECT origin, destination FROM links UNION SELECT destination, origin FROM links
),
reachable AS (
    SELECT origin AS airport, origin AS other FROM neighbours
    UNION
    SELECT airport, destination FROM reachable JOIN neighbours ON origin = other
),
grouped AS (
    SELECT airport, min(other) AS group_code, count(*) AS group_airports FROM reachable GROUP BY ALL
)
SELECT *
FROM grouped
JOIN (
    SELECT group_code, count(*) AS group_routes
    FROM links JOIN grouped ON airport = origin GROUP BY ALL
) USING (group_code)
