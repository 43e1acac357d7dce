WITH slots AS (
    SELECT *, price_usd IS DISTINCT FROM lag(price_usd) OVER of_flight AS changed
    FROM (SELECT DISTINCT origin, destination, departure_date, flight_number FROM flight_prices)
    JOIN daily_price_stats USING (origin, destination, departure_date)
    LEFT JOIN flight_prices USING (origin, destination, departure_date, run_date, flight_number)
    WINDOW of_flight AS (
        PARTITION BY origin, destination, departure_date, flight_number ORDER BY run_date)
),
periods AS (
    SELECT origin, destination, departure_date, flight_number, run_date AS valid_from,
        lead(run_date) OVER (
            PARTITION BY origin, destination, departure_date, flight_number ORDER BY run_date
        ) AS valid_to,
        price_usd
    FROM slots
    WHERE changed
)
SELECT periods.*, count(*) AS observations, valid_to IS NULL AS is_current
FROM periods
JOIN daily_price_stats USING (origin, destination, departure_date)
WHERE price_usd IS NOT NULL AND run_date >= valid_from AND coalesce(run_date < valid_to, true)
GROUP BY ALL
