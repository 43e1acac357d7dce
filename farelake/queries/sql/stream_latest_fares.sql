SELECT origin, destination, departure_date, run_date,
    count(price_usd) AS offer_count,
    min(price_usd) AS min_price_usd,
    first(airline ORDER BY price_usd, airline NULLS LAST) AS airline
FROM (
    SELECT origin, destination, departure_date, max(run_date) AS run_date
    FROM flight_searches
    GROUP BY ALL
)
LEFT JOIN staged_offers USING (origin, destination, departure_date, run_date)
GROUP BY ALL
