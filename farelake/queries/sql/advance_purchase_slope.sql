SELECT origin, destination,
    count(*) AS observations,
    regr_slope(min_price_usd, departure_date - run_date) AS slope_usd_per_day,
    regr_intercept(min_price_usd, departure_date - run_date) AS intercept_usd,
    CASE WHEN count(DISTINCT min_price_usd) > 1
        THEN regr_r2(min_price_usd, departure_date - run_date) END AS r_squared
FROM daily_price_stats
GROUP BY origin, destination
HAVING count(DISTINCT departure_date - run_date) > 1
