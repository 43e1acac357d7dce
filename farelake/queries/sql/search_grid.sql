SELECT DISTINCT origin, destination, run_date + days_ahead AS departure_date, run_date, days_ahead,
    md5(origin || destination || departure_date || run_date) AS search_id
FROM routes, horizons, daily_runs
