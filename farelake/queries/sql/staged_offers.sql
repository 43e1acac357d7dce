SELECT *, (departure_date - run_date)::INTEGER AS days_ahead
FROM traced_offers
WHERE list_name = 'best_flights' AND fate = 'staged'
