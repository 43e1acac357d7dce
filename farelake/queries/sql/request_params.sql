SELECT search_id, run_date, 'google_flights' AS engine, origin AS departure_id,
    destination AS arrival_id, departure_date::VARCHAR AS outbound_date, '2' AS type,
    'USD' AS currency, 'en' AS hl
FROM pending_searches
