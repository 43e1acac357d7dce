WITH considered AS (
    SELECT record_id, search_id, origin, destination, departure_date, run_date
    FROM load_records
    WHERE search_id || origin || destination || departure_date || run_date IS NOT NULL
),
claims AS (
    SELECT search_id, origin, destination, departure_date, run_date FROM considered
    UNION
    SELECT search_id, origin, destination, departure_date, run_date FROM flight_searches
),
audited AS (
    SELECT record_id, search_id,
        md5(origin || destination || departure_date || run_date) AS expected_id,
        search_id <> expected_id AS wrong_id,
        (SELECT count(*) FROM claims WHERE claims.search_id = considered.search_id) > 1 AS shared_id
    FROM considered
)
SELECT * FROM audited WHERE wrong_id OR shared_id
