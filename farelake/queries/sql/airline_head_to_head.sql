WITH fares AS (
    SELECT search_id, origin, destination, airline, min(price_usd) AS fare
    FROM staged_offers
    GROUP BY ALL
)
SELECT a.airline AS airline_a, b.airline AS airline_b,
    count(*) AS shared_searches,
    count(DISTINCT (a.origin, a.destination)) AS shared_routes,
    count(*) FILTER (a.fare < b.fare) AS a_cheaper,
    count(*) FILTER (a.fare > b.fare) AS b_cheaper,
    count(*) FILTER (a.fare = b.fare) AS tied,
    (round(sum(a.fare - b.fare) * 100 / count(*)) / 100)::DECIMAL(18, 2) AS avg_gap_usd
FROM fares a
JOIN fares b ON a.search_id = b.search_id AND a.airline < b.airline
GROUP BY a.airline, b.airline
