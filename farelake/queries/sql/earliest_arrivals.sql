WITH RECURSIVE reached AS (
    SELECT run_date, departure_date, destination AS airport, arrives, arrival_time
    FROM timed_offers
    SEMI JOIN busiest_origin USING (origin)
    WHERE leaves IS NOT NULL AND arrives IS NOT NULL
    UNION
    SELECT run_date, departure_date, destination, onward.arrives, onward.arrival_time
    FROM reached
    JOIN timed_offers onward USING (run_date, departure_date)
    WHERE origin = airport AND leaves >= reached.arrives + 90 AND onward.arrives IS NOT NULL
)
SELECT run_date, departure_date, airport, min(arrival_time) AS arrival_time
FROM reached
WHERE airport <> (SELECT origin FROM busiest_origin)
GROUP BY ALL
