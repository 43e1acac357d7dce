SELECT origin, run_date, (row_number() OVER steepest_first)::INTEGER AS drop_rank, destination,
    departure_date, avg_price_usd, prev_day_avg_price, price_change_usd, price_change_pct,
    is_new_low
FROM price_trends
WHERE price_change_usd < 0
WINDOW steepest_first AS (
    PARTITION BY origin, run_date
    ORDER BY price_change_pct, price_change_usd, destination, departure_date
)
QUALIFY drop_rank <= 10
