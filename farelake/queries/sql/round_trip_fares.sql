SELECT away.origin, away.destination, away.departure_date, away.run_date,
    back.departure_date AS return_date,
    (back.departure_date - away.departure_date)::INTEGER AS nights,
    away.min_price_usd AS outbound_usd,
    back.min_price_usd AS return_usd,
    (outbound_usd + return_usd)::DECIMAL(18, 2) AS total_usd
FROM daily_price_stats away
JOIN daily_price_stats back
    ON back.origin = away.destination AND back.destination = away.origin
    AND back.run_date = away.run_date AND back.departure_date > away.departure_date
WHERE away.origin <> away.destination
