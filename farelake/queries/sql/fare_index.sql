WITH calendar AS (
    SELECT *, lag(run_date) OVER (PARTITION BY days_ahead ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT days_ahead, run_date FROM horizon_fares)
),
linked AS (
    SELECT days_ahead, run_date, count(earlier_usd) AS matched_routes,
        coalesce(geomean(avg_price_usd / earlier_usd), 1) AS link_ratio
    FROM horizon_fares
    JOIN calendar USING (days_ahead, run_date)
    LEFT JOIN (
        SELECT origin, destination, days_ahead, run_date AS previous_date,
            avg_price_usd AS earlier_usd
        FROM horizon_fares
    ) USING (origin, destination, days_ahead, previous_date)
    GROUP BY days_ahead, run_date
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY days_ahead ORDER BY run_date) AS index_value
FROM linked
