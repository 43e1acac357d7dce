WITH best AS (
    SELECT search_id, min(price_usd) AS best_price_usd FROM staged_offers GROUP BY ALL
)
SELECT search_id, origin, destination, departure_date, run_date, airline, flight_number,
    price_usd AS other_price_usd, best_price_usd,
    (best_price_usd - price_usd)::DECIMAL(18, 2) AS saving_usd
FROM traced_offers
LEFT JOIN best USING (search_id)
WHERE list_name = 'other_flights' AND fate = 'staged' AND coalesce(saving_usd > 0, true)
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY price_usd, offer_pos) = 1
