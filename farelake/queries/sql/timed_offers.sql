-- The staged offers with their first departure and final arrival in clock minutes.
SELECT origin, destination, departure_date, run_date, offer.price_usd,
    leaving.minutes AS leaves, landing.minutes AS arrives, landing.written AS arrival_time
FROM staged_offers offer
JOIN journey_totals journey
    ON journey.search_id = offer.search_id AND journey.price_usd = offer.price_usd
    AND journey.airline IS NOT DISTINCT FROM offer.airline
LEFT JOIN clock_times leaving ON leaving.written = departure_time
LEFT JOIN clock_times landing ON landing.written = final_arrival_time
