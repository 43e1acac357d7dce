SELECT search_id, list_name, offer_pos, leg_pos,
    leg ->> '$.departure_airport.id' AS from_airport,
    leg ->> '$.arrival_airport.id' AS to_airport,
    leg ->> '$.departure_airport.time' AS departure_time,
    leg ->> '$.arrival_airport.time' AS arrival_time,
    CASE WHEN regexp_full_match(leg ->> '$.duration', ' *[+-]?\d+ *')
        THEN try_cast(trim(leg ->> '$.duration') AS INTEGER) END AS duration_minutes,
    leg ->> '$.airline' AS airline,
    leg ->> '$.flight_number' AS flight_number,
    leg ->> '$.travel_class' AS travel_class
FROM (
    SELECT search_id, list_name, offer_pos, unnest(legs) AS leg,
        (generate_subscripts(legs, 1) - 1)::INTEGER AS leg_pos
    FROM listed_offers
)
