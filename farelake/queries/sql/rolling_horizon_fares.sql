SELECT origin, destination, days_ahead, today.run_date, today.avg_price_usd,
    (today.avg_price_usd - max(past.avg_price_usd) FILTER (past.run_date = today.run_date - 1))
        ::DECIMAL(18, 2) AS day_change_usd,
    count(*) AS week_observations,
    (round(sum(past.avg_price_usd) * 100 / count(*)) / 100)::DECIMAL(18, 2) AS week_avg_usd,
    min(past.min_price_usd) AS week_low_usd
FROM horizon_fares today
JOIN horizon_fares past USING (origin, destination, days_ahead)
WHERE past.run_date BETWEEN today.run_date - 6 AND today.run_date
GROUP BY origin, destination, days_ahead, today.run_date, today.avg_price_usd
