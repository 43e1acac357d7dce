SELECT search_id,
    count(*) FILTER (fate = 'duplicate') AS dropped,
    count(DISTINCT flight_number) - count(DISTINCT flight_number) FILTER (fate = 'staged')
        AS hidden_flights,
    (round(sum(price_usd) * 100 / count(*)) / 100)::DECIMAL(18, 2) AS avg_before_usd,
    (round(sum(price_usd) FILTER (fate = 'staged') * 100 / (count(*) - dropped)) / 100)
        ::DECIMAL(18, 2) AS avg_after_usd
FROM explode_offers
WHERE fate IN ('staged', 'duplicate')
GROUP BY search_id
HAVING dropped > 0
