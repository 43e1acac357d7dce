-- The observations, with how many days ahead each was made.
SELECT *, (departure_date - run_date)::INTEGER AS days_ahead
FROM daily_price_stats
