WITH known AS (
    SELECT stats.*
    FROM daily_price_stats stats
    JOIN flight_searches USING (origin, destination, departure_date, run_date)
    WHERE epoch(pulled_at) < (SELECT epoch(max(run_date) - 7) FROM flight_searches)
),
back_then AS (
    SELECT *,
        lag(avg_price_usd) OVER series AS prev_day_avg_price,
        (avg_price_usd - prev_day_avg_price)::DECIMAL(18, 2) AS price_change_usd,
        (round(price_change_usd::DECIMAL(38, 2) * 1000000 / (prev_day_avg_price * 100)) / 100)
            ::DECIMAL(18, 2) AS price_change_pct,
        min(avg_price_usd) OVER series AS all_time_min_price,
        row_number() OVER series > 1 AND avg_price_usd <= all_time_min_price AS is_new_low
    FROM known
    WINDOW series AS (PARTITION BY origin, destination, departure_date ORDER BY run_date)
)
SELECT *, false AS revised_since FROM (FROM back_then INTERSECT FROM price_trends)
UNION ALL
SELECT *, true FROM (FROM back_then EXCEPT FROM price_trends)
