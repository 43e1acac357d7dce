-- Each flight's lowest price in each search.
SELECT origin, destination, departure_date, run_date, flight_number, min(price_usd) AS price_usd
FROM staged_offers
WHERE flight_number IS NOT NULL
GROUP BY ALL
