WITH waits AS (
    SELECT leg.*,
        CASE WHEN leg_pos = 0 THEN 0 ELSE leaving.minutes - lag(landing.minutes) OVER legs END
            AS wait
    FROM flight_legs leg
    LEFT JOIN clock_times leaving ON leaving.written = departure_time
    LEFT JOIN clock_times landing ON landing.written = arrival_time
    WINDOW legs AS (PARTITION BY search_id, list_name, offer_pos ORDER BY leg_pos)
)
SELECT search_id, offer.airline, price_usd,
    count(*)::INTEGER AS leg_count,
    CASE WHEN count(leg.duration_minutes) = count(*) THEN sum(leg.duration_minutes) END::BIGINT
        AS flying_minutes,
    CASE WHEN count(*) FILTER (wait >= 0) = count(*) THEN sum(wait) END::BIGINT AS layover_minutes,
    flying_minutes + layover_minutes AS journey_minutes,
    last(leg.arrival_time ORDER BY leg_pos) AS final_arrival_time,
    count(DISTINCT leg.airline)::INTEGER AS carriers
FROM staged_offers offer
JOIN waits leg USING (search_id, list_name, offer_pos)
GROUP BY search_id, offer.airline, price_usd
