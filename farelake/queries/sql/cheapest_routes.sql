WITH compared AS (
    SELECT own.origin, own.destination, own.departure_date, own.run_date, own.airline,
        own.flight_number, own.duration_minutes, own.stops, own.travel_class, own.price_usd,
        1 + count(*) FILTER (peer.price_usd < own.price_usd) AS price_rank,
        count(*) AS peers,
        sum(peer.price_usd) * 100 AS total_cents,
        sum(own.price_usd - peer.price_usd) * 100 AS excess_cents,
        min(peer.price_usd) AS lowest,
        max(peer.price_usd) AS highest
    FROM staged_offers own
    JOIN staged_offers peer USING (search_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (peers, total_cents, excess_cents, lowest, highest),
    (round(total_cents / peers) / 100)::DECIMAL(18, 2) AS avg_price_usd,
    lowest AS min_price_usd,
    highest AS max_price_usd,
    (round(excess_cents / peers) / 100)::DECIMAL(18, 2) AS diff_from_avg,
    (round(excess_cents * 10000 / total_cents) / 100)::DECIMAL(18, 2) AS pct_diff_from_avg
FROM compared
