SELECT airline, min(price_usd) AS min_price_usd
FROM staged_offers
GROUP BY ALL
