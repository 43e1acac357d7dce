SELECT table_name, run_date, count(*) AS published_rows, count(*) AS stored_rows
FROM (
    SELECT 'flight_searches' AS table_name, run_date FROM flight_searches
    UNION ALL SELECT 'cheapest_routes', run_date FROM cheapest_routes
    UNION ALL SELECT 'price_trends', run_date FROM price_trends)
GROUP BY ALL
