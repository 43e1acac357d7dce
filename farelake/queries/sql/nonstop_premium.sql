WITH premiums AS (
    SELECT origin, destination, travel_class, search_id,
        min(price_usd) FILTER (stops = 0) - min(price_usd) FILTER (stops > 0) AS premium
    FROM staged_offers
    GROUP BY ALL
)
SELECT origin, destination, travel_class,
    count(*) AS searches,
    count(*) FILTER (premium < 0) AS nonstop_cheaper,
    (round(sum(premium) * 100 / count(*)) / 100)::DECIMAL(18, 2) AS avg_premium_usd,
    list_sort(list(premium))[(count(*) + 1) // 2]::DECIMAL(18, 2) AS median_premium_usd
FROM premiums
WHERE travel_class IS NOT NULL AND premium IS NOT NULL
GROUP BY origin, destination, travel_class
