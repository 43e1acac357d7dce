SELECT origin, destination, departure_date, run_date, avg_price_usd
FROM daily_price_stats
SEMI JOIN (
    SELECT origin, destination FROM daily_price_stats
    GROUP BY ALL ORDER BY count(*) DESC, origin, destination LIMIT 1
) USING (origin, destination)
