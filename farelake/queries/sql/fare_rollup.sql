SELECT (3 - bit_count(grouping(origin, destination, airline)))::INTEGER AS depth,
    origin, destination, airline,
    count(*) AS offers,
    count(DISTINCT search_id) AS searches,
    min(price_usd) AS min_price_usd,
    (round(sum(price_usd) * 100 / count(*)) / 100)::DECIMAL(18, 2) AS avg_price_usd,
    list_sort(list(price_usd))[(count(*) + 1) // 2] AS median_price_usd,
    max(price_usd) AS max_price_usd
FROM staged_offers
GROUP BY ROLLUP (origin, destination, airline)
HAVING offers > 0
