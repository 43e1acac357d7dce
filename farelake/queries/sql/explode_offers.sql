SELECT search_id, offer_pos, airline, flight_number, duration_minutes, stops, price_usd, fate
FROM traced_offers
WHERE list_name = 'best_flights'
