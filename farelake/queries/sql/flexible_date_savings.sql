WITH coming AS (
    SELECT origin, destination, departure_date, arg_max(min_price_usd, run_date) AS fare_usd
    FROM daily_price_stats
    WHERE departure_date > (SELECT max(run_date) FROM flight_searches)
    GROUP BY ALL
)
SELECT origin, destination, own.departure_date, own.fare_usd,
    other.departure_date AS better_date,
    other.fare_usd AS better_fare_usd,
    (own.fare_usd - other.fare_usd)::DECIMAL(18, 2) AS saving_usd
FROM coming own
JOIN coming other USING (origin, destination)
WHERE abs(other.departure_date - own.departure_date) <= 3 AND other.fare_usd < own.fare_usd
QUALIFY row_number() OVER (
    PARTITION BY origin, destination, own.departure_date ORDER BY better_fare_usd, better_date
) = 1
