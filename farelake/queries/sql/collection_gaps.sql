WITH spans AS (
    SELECT origin, destination, min(run_date) AS first_day,
        (SELECT max(run_date) FROM daily_runs) AS final_day
    FROM flight_searches
    SEMI JOIN routes USING (origin, destination)
    GROUP BY origin, destination
),
expected AS (
    SELECT *, run_date + days_ahead AS departure_date
    FROM (
        SELECT *, unnest(generate_series(first_day, final_day, INTERVAL 1 DAY))::DATE AS run_date
        FROM spans
    ), horizons
),
missed AS (
    SELECT *, run_date - (row_number() OVER by_day)::INTEGER AS stretch
    FROM expected
    ANTI JOIN flight_searches USING (origin, destination, departure_date, run_date)
    WINDOW by_day AS (PARTITION BY origin, destination, days_ahead ORDER BY run_date)
)
SELECT origin, destination, days_ahead, min(run_date) AS gap_start, max(run_date) AS gap_end,
    count(*)::INTEGER AS gap_days, bool_or(run_date = final_day) AS is_open
FROM missed
GROUP BY origin, destination, days_ahead, stretch
