-- The standard checks, with the row count of each checked table.
WITH cells AS (
    SELECT 'flight_searches' AS table_name, unnest(map_entries(MAP {
        'search_id': search_id IS NULL, 'origin': origin IS NULL,
        'destination': destination IS NULL, 'departure_date': departure_date IS NULL,
        'run_date': run_date IS NULL, 'raw_payload': raw_payload IS NULL})) AS cell
    FROM flight_searches
    UNION ALL
    SELECT 'stg_flights', unnest(map_entries(MAP {
        'search_id': search_id IS NULL, 'origin': origin IS NULL,
        'destination': destination IS NULL, 'departure_date': departure_date IS NULL,
        'airline': airline IS NULL, 'price_usd': price_usd IS NULL}))
    FROM stg_flights
    UNION ALL
    SELECT 'cheapest_routes', unnest(map_entries(MAP {
        'origin': origin IS NULL, 'destination': destination IS NULL,
        'departure_date': departure_date IS NULL, 'price_usd': price_usd IS NULL,
        'price_rank': price_rank IS NULL}))
    FROM cheapest_routes
    UNION ALL
    SELECT 'price_trends', unnest(map_entries(MAP {
        'origin': origin IS NULL, 'destination': destination IS NULL,
        'departure_date': departure_date IS NULL, 'run_date': run_date IS NULL,
        'avg_price_usd': avg_price_usd IS NULL}))
    FROM price_trends
)
SELECT table_name, cell.key AS column_name, 'not_null' AS check_name,
    count(*) FILTER (cell.value) AS failures, failures = 0 AS passed, count(*) AS rows_checked
FROM cells
GROUP BY table_name, cell.key
UNION ALL
SELECT 'flight_searches', 'search_id', 'unique',
    count(search_id) FILTER (copies > 1) AS failures, failures = 0, sum(copies)::BIGINT
FROM (SELECT search_id, count(*) AS copies FROM flight_searches GROUP BY ALL)
