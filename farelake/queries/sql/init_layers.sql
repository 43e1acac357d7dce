SELECT run_date,
    count(*) AS searches,
    count(DISTINCT (origin, destination)) AS route_count,
    sum(strlen(raw_payload))::BIGINT AS payload_bytes,
    max(pulled_at) AS last_pulled_at
FROM flight_searches
GROUP BY ALL
