SELECT run_date,
    count(*) AS planned,
    count(raw_payload) AS skipped,
    count(*) FILTER (raw_payload IS NULL AND outcome = 'ok') AS fetched,
    count(*) FILTER (raw_payload IS NULL AND outcome <> 'ok') AS failed,
    (SELECT count(*) FROM ingested_searches added WHERE added.run_date = made.run_date) AS inserted
FROM fetch_results made
LEFT JOIN flight_searches USING (origin, destination, departure_date, run_date)
GROUP BY run_date
