SELECT origin, destination, departure_date, run_date, airline, flight_number, price_usd, stops
FROM staged_offers
WHERE run_date = (SELECT max(run_date) FROM flight_searches)
QUALIFY price_usd = min(price_usd) OVER (PARTITION BY origin, destination)
