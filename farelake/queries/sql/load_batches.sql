-- Without pulled_at, which is the time of the load.
SELECT search_id, origin, destination, departure_date, run_date, md5(raw_payload) AS payload_md5,
    NULL::BIGINT AS record_id
FROM flight_searches
UNION ALL
SELECT search_id, origin, destination, departure_date, run_date, md5(raw_payload), record_id
FROM record_fates
WHERE fate = 'inserted'
