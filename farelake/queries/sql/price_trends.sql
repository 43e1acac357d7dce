WITH with_history AS (
    SELECT seen.*,
        arg_max(past.avg_price_usd, past.run_date) AS prev_day_avg_price,
        min(past.avg_price_usd) AS earlier_low
    FROM daily_price_stats seen
    LEFT JOIN daily_price_stats past
        ON past.origin = seen.origin AND past.destination = seen.destination
        AND past.departure_date = seen.departure_date AND past.run_date < seen.run_date
    GROUP BY ALL
)
SELECT * EXCLUDE (earlier_low),
    (avg_price_usd - prev_day_avg_price)::DECIMAL(18, 2) AS price_change_usd,
    (round(price_change_usd::DECIMAL(38, 2) * 1000000 / (prev_day_avg_price * 100)) / 100)
        ::DECIMAL(18, 2) AS price_change_pct,
    least(avg_price_usd, earlier_low) AS all_time_min_price,
    coalesce(avg_price_usd <= earlier_low, false) AS is_new_low
FROM with_history
