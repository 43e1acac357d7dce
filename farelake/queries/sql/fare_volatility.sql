SELECT origin, destination,
    count(*) AS changes,
    count(*) FILTER (price_change_usd > 0) AS rises,
    count(*) FILTER (price_change_usd < 0) AS drops,
    (round(sum(abs(price_change_pct)) * 100 / count(price_change_pct)) / 100)
        ::DECIMAL(18, 2) AS avg_move_pct,
    max(abs(price_change_pct)) AS max_move_pct
FROM price_trends
WHERE price_change_usd IS NOT NULL
GROUP BY origin, destination
