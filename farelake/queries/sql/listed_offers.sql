-- Every element of both offer lists, with its fields as staging reads them.
WITH lists AS (
    SELECT * EXCLUDE (raw_payload),
        unnest(['best_flights', 'other_flights']) AS list_name,
        CASE WHEN json_valid(raw_payload) THEN raw_payload END AS payload
    FROM flight_searches
),
elements AS (
    SELECT * EXCLUDE (payload, items),
        unnest(items) AS offer,
        (generate_subscripts(items, 1) - 1)::INTEGER AS offer_pos
    FROM (SELECT *, json_extract(payload -> list_name, '$[*]') AS items FROM lists)
),
texts AS (
    SELECT *,
        offer ->> '$.price' AS price_text,
        offer ->> '$.flights[0].duration' AS duration_text,
        json_type(offer, '$.flights') AS flights_type
    FROM elements
)
SELECT search_id, origin, destination, departure_date, run_date, pulled_at, list_name, offer_pos,
    offer ->> '$.flights[0].airline' AS airline,
    offer ->> '$.flights[0].flight_number' AS flight_number,
    offer ->> '$.flights[0].departure_airport.time' AS departure_time,
    offer ->> '$.flights[0].arrival_airport.time' AS arrival_time,
    offer ->> '$.flights[0].travel_class' AS travel_class,
    offer ->> '$.type' AS flight_type,
    offer ->> '$.booking_token' AS booking_token,
    json_extract(offer, '$.flights[*]') AS legs,
    CASE WHEN regexp_full_match(duration_text, ' *[+-]?\d+ *')
        THEN try_cast(trim(duration_text) AS INTEGER) END AS duration_minutes,
    CASE WHEN regexp_full_match(price_text, ' *[+-]?\d+(\.\d\d?0*)? *')
        THEN try_cast(trim(price_text) AS DECIMAL(18, 2)) END AS price_usd,
    CASE WHEN flights_type IS NULL THEN 0
        WHEN flights_type = 'ARRAY' THEN len(legs) - 1 END::INTEGER AS stops,
    price_text IS NOT NULL AND price_usd IS NULL AS bad_price,
    duration_text IS NOT NULL AND duration_minutes IS NULL AS bad_duration,
    stops IS NULL AS bad_flights
FROM texts
