-- For each number of tickets, the cheapest chain to each airport that visits no airport twice.
WITH RECURSIVE chains AS (
    SELECT run_date, departure_date, destination AS airport,
        min_price_usd::DECIMAL(38, 2) AS total, 1 AS tickets, [origin, destination] AS visited
    FROM daily_price_stats
    SEMI JOIN busiest_origin USING (origin)
    WHERE destination <> origin
    UNION ALL
    SELECT run_date, departure_date, destination, min(total + min_price_usd), tickets + 1,
        arg_min(list_append(visited, destination), total + min_price_usd)
    FROM chains
    JOIN daily_price_stats USING (run_date, departure_date)
    WHERE origin = airport AND NOT list_contains(visited, destination)
    GROUP BY run_date, departure_date, destination, tickets
)
SELECT run_date, departure_date, airport,
    min(total)::DECIMAL(18, 2) AS total_usd,
    first(tickets ORDER BY total, tickets) AS tickets,
    (min(total) FILTER (tickets = 1))::DECIMAL(18, 2) AS through_usd
FROM chains
GROUP BY run_date, departure_date, airport
