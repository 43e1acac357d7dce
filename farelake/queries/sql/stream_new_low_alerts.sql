SELECT origin, destination, departure_date, seen.run_date, seen.avg_price_usd,
    min(past.avg_price_usd) AS previous_low_usd,
    (previous_low_usd - seen.avg_price_usd)::DECIMAL(18, 2) AS below_low_usd
FROM daily_price_stats seen
JOIN daily_price_stats past USING (origin, destination, departure_date)
WHERE past.run_date < seen.run_date
GROUP BY origin, destination, departure_date, seen.run_date, seen.avg_price_usd
HAVING below_low_usd >= 0
