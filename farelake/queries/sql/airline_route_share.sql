SELECT origin, destination, airline,
    count(*) AS offers,
    count(DISTINCT (departure_date, run_date)) AS searches,
    count(*) FILTER (price_rank = 1) AS wins,
    (round(offers * 10000 / sum(count(*)) OVER (PARTITION BY origin, destination)) / 100)
        ::DECIMAL(18, 2) AS offer_share_pct,
    (round(wins * 10000 / searches) / 100)::DECIMAL(18, 2) AS win_pct
FROM cheapest_routes
GROUP BY origin, destination, airline
