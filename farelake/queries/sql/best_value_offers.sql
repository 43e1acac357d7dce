SELECT search_id, airline, price_usd, journey_minutes,
    (price_usd - min(price_usd) OVER (PARTITION BY search_id))::DECIMAL(18, 2) AS extra_usd
FROM journey_totals own
WHERE journey_minutes IS NOT NULL AND NOT EXISTS (
    FROM journey_totals rival
    WHERE rival.search_id = own.search_id
        AND rival.price_usd <= own.price_usd AND rival.journey_minutes <= own.journey_minutes
        AND (rival.price_usd < own.price_usd OR rival.journey_minutes < own.journey_minutes)
)
