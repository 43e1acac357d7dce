SELECT origin, isodow(departure_date)::INTEGER AS weekday,
    CASE WHEN written IS NULL THEN 'unknown'
        WHEN written[12:13] < '06' THEN 'night'
        WHEN written[12:13] < '12' THEN 'morning'
        WHEN written[12:13] < '18' THEN 'afternoon'
        ELSE 'evening' END AS slot,
    count(*) AS offers,
    count(*) FILTER (price_usd = lowest) AS cheapest_count,
    min(price_usd) AS min_price_usd,
    (round(sum(price_usd) * 100 / count(*)) / 100)::DECIMAL(18, 2) AS avg_price_usd
FROM (SELECT *, min(price_usd) OVER (PARTITION BY search_id) AS lowest FROM staged_offers)
LEFT JOIN clock_times ON written = departure_time
GROUP BY origin, weekday, slot
