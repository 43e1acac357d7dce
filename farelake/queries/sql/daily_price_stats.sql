SELECT origin, destination, departure_date, run_date,
    (round(sum(price_usd) * 100 / count(*)) / 100)::DECIMAL(18, 2) AS avg_price_usd,
    min(price_usd) AS min_price_usd,
    count(*) AS offer_count
FROM staged_offers
GROUP BY ALL
