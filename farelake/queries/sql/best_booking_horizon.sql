WITH overpays AS (
    SELECT origin, destination, unnest([30, 14, 7, 1]) AS days_ahead,
        unnest(fares) - list_min(fares) AS overpay
    FROM (SELECT *, [fare_30_usd, fare_14_usd, fare_7_usd, fare_1_usd] AS fares FROM booking_curve)
    WHERE list_count(fares) = 4
)
SELECT origin, destination, days_ahead,
    count(*) AS departures,
    count(*) FILTER (overpay = 0) AS times_cheapest,
    (round(sum(overpay) * 100 / count(*)) / 100)::DECIMAL(18, 2) AS avg_overpay_usd,
    rank() OVER (PARTITION BY origin, destination ORDER BY sum(overpay), days_ahead) = 1 AS is_best
FROM overpays
GROUP BY origin, destination, days_ahead
