WITH pairs AS (
    SELECT one.origin, two.destination, departure_date, run_date,
        one.destination AS via_airport,
        (two.leaves - one.arrives)::INTEGER AS transfer_minutes,
        (one.price_usd + two.price_usd)::DECIMAL(18, 2) AS total_usd
    FROM timed_offers one
    JOIN timed_offers two USING (departure_date, run_date)
    WHERE two.origin = one.destination AND two.leaves - one.arrives BETWEEN 90 AND 720
)
SELECT pairs.*, min_price_usd AS through_usd,
    (min_price_usd - total_usd)::DECIMAL(18, 2) AS saving_usd
FROM pairs
JOIN daily_price_stats USING (origin, destination, departure_date, run_date)
WHERE origin <> destination AND via_airport NOT IN (origin, destination) AND saving_usd > 0
QUALIFY row_number() OVER (
    PARTITION BY origin, destination, departure_date, run_date
    ORDER BY total_usd, transfer_minutes, via_airport
) = 1
