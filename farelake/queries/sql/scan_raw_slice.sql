WITH found AS (
    SELECT 'run_dates' AS lookup, *
    FROM flight_searches
    QUALIFY dense_rank() OVER (ORDER BY run_date DESC) <= 3
    UNION ALL
    SELECT 'route', *
    FROM flight_searches
    SEMI JOIN (
        SELECT origin, destination FROM flight_searches
        GROUP BY ALL ORDER BY count(*) DESC, origin, destination LIMIT 1
    ) USING (origin, destination)
)
SELECT lookup, search_id, origin, destination, departure_date, run_date,
    md5(raw_payload) AS payload_md5, pulled_at
FROM found
