-- Without pulled_at, which is the time of the load.
SELECT search_id, origin, destination, departure_date, run_date, md5(raw_payload) AS payload_md5,
    false AS is_new
FROM flight_searches
UNION ALL
SELECT search_id, origin, destination, departure_date, run_date, md5(raw_payload), true
FROM ingested_searches
WHERE run_date = (SELECT max(run_date) FROM daily_runs)
