WITH steps AS (
    SELECT origin, destination, departure_date, run_date,
        lag(run_date) OVER (PARTITION BY origin, destination, departure_date ORDER BY run_date)
            AS prev_run_date
    FROM daily_price_stats
    QUALIFY prev_run_date IS NOT NULL
),
compared AS (
    SELECT steps.*, flight_number,
        max(price_usd) FILTER (flight.run_date = steps.run_date) AS now_usd,
        max(price_usd) FILTER (flight.run_date = prev_run_date) AS before_usd
    FROM steps
    LEFT JOIN flight_prices flight USING (origin, destination, departure_date)
    GROUP BY ALL
)
SELECT origin, destination, departure_date, run_date, prev_run_date,
    count(now_usd) FILTER (before_usd IS NULL) AS added,
    count(before_usd) FILTER (now_usd IS NULL) AS removed,
    count(*) FILTER (now_usd < before_usd) AS cheaper,
    count(*) FILTER (now_usd > before_usd) AS dearer,
    count(*) FILTER (now_usd = before_usd) AS same_price
FROM compared
GROUP BY ALL
