SELECT to_airport AS airport, count(*) AS transfers,
    (sum(count(*)) OVER ())::BIGINT AS total_transfers
FROM (
    FROM flight_legs
    QUALIFY leg_pos < max(leg_pos) OVER (PARTITION BY search_id, list_name, offer_pos)
)
WHERE to_airport IS NOT NULL
GROUP BY to_airport
QUALIFY transfers * 1000 >= total_transfers
