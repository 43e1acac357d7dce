WITH centred AS (
    SELECT *, count(*) OVER peers AS group_size,
        quantile_disc(price_usd, 0.5) OVER peers AS median_usd,
        abs(price_usd - median_usd)::DECIMAL(18, 2) AS distance
    FROM staged_offers
    WINDOW peers AS (PARTITION BY origin, destination, days_ahead, travel_class)
)
SELECT search_id, airline, price_usd, travel_class, median_usd,
    quantile_disc(distance, 0.5) OVER (
        PARTITION BY origin, destination, days_ahead, travel_class) AS mad_usd,
    CASE WHEN price_usd < median_usd THEN 'low' ELSE 'high' END AS direction
FROM centred
WHERE group_size >= 10
QUALIFY distance > 5 * mad_usd AND 2 * distance > median_usd
