SELECT origin, destination, departure_date,
    max(min_price_usd) FILTER (departure_date - run_date = 30) AS fare_30_usd,
    max(min_price_usd) FILTER (departure_date - run_date = 14) AS fare_14_usd,
    max(min_price_usd) FILTER (departure_date - run_date = 7) AS fare_7_usd,
    max(min_price_usd) FILTER (departure_date - run_date = 1) AS fare_1_usd,
    (round((fare_1_usd - fare_30_usd)::DECIMAL(38, 2) * 1000000 / (fare_30_usd * 100)) / 100)
        ::DECIMAL(18, 2) AS late_premium_pct
FROM daily_price_stats
GROUP BY origin, destination, departure_date
