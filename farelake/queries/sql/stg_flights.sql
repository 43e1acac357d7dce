-- Without _loaded_at, which is the time of the query.
SELECT search_id, origin, destination, departure_date, run_date, airline, flight_number,
    departure_time, arrival_time, duration_minutes, travel_class, stops, price_usd, flight_type,
    booking_token
FROM staged_offers
