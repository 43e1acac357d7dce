WITH spans AS (
    SELECT origin, destination, departure_date, min(run_date) AS first_day,
        least(departure_date, (SELECT max(run_date) FROM flight_searches)) AS final_day
    FROM daily_price_stats
    GROUP BY origin, destination, departure_date
),
calendar AS (
    SELECT *, unnest(generate_series(first_day, final_day, INTERVAL 1 DAY))::DATE AS run_date
    FROM spans
)
SELECT origin, destination, departure_date, calendar.run_date AS as_of_date,
    seen.run_date AS observed_on, (as_of_date - observed_on)::INTEGER AS age_days,
    avg_price_usd, min_price_usd
FROM calendar
ASOF JOIN daily_price_stats seen USING (origin, destination, departure_date, run_date)
