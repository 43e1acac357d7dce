SELECT search_id, offer_pos, fault, run_date
FROM (
    SELECT *, unnest([
        CASE WHEN bad_price THEN 'price' END,
        CASE WHEN bad_duration THEN 'duration' END,
        CASE WHEN bad_flights THEN 'flights' END]) AS fault
    FROM listed_offers
)
WHERE list_name = 'best_flights' AND fault IS NOT NULL
UNION ALL
SELECT search_id, NULL, 'best_flights', run_date
FROM flight_searches
WHERE json_type(CASE WHEN json_valid(raw_payload) THEN raw_payload END, '$.best_flights') <> 'ARRAY'
