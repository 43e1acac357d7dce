SELECT chart, row_count, coalesce(total, 0)::DECIMAL(18, 2) AS measure_total
FROM (
    SELECT 'airline_min_price' AS chart, count(*) AS row_count, sum(min_price_usd) AS total
    FROM airline_min_price
    UNION ALL
    SELECT 'route_price_series', count(*), sum(avg_price_usd) FROM route_price_series
    UNION ALL
    SELECT 'cheapest_offers', count(*), sum(price_usd) FROM cheapest_offers
    UNION ALL
    SELECT 'new_low_count', count(*), sum(n)::BIGINT FROM new_low_count
)
