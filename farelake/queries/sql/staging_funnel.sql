SELECT run_date,
    count(DISTINCT search_id) AS searches,
    count(fate) AS listed,
    count(*) FILTER (fate = 'malformed') AS malformed,
    count(*) FILTER (fate = 'unpriced') AS unpriced,
    count(*) FILTER (fate = 'duplicate') AS duplicate,
    count(*) FILTER (fate = 'staged') AS staged,
    (SELECT count(*) FROM cheapest_routes mart WHERE mart.run_date = raw.run_date) AS ranked_rows,
    (SELECT count(*) FROM price_trends mart WHERE mart.run_date = raw.run_date) AS trend_rows,
    searches - count(DISTINCT search_id) FILTER (fate = 'staged') AS empty_searches
FROM flight_searches raw
LEFT JOIN explode_offers USING (search_id)
GROUP BY run_date
