WITH checked AS (
    SELECT record_id, batch_id, unnest(map_entries(MAP {
        'search_id': CASE WHEN search_id IS NULL THEN 'not_null'
            WHEN length(search_id) > 32 THEN 'too_long' END,
        'origin': CASE WHEN origin IS NULL THEN 'not_null'
            WHEN length(origin) > 10 THEN 'too_long' END,
        'destination': CASE WHEN destination IS NULL THEN 'not_null'
            WHEN length(destination) > 10 THEN 'too_long' END,
        'departure_date': CASE WHEN departure_date IS NULL THEN 'not_null' END,
        'run_date': CASE WHEN run_date IS NULL THEN 'not_null' END,
        'raw_payload': CASE WHEN raw_payload IS NULL THEN 'not_null'
            WHEN NOT json_valid(raw_payload) THEN 'not_json' END})) AS cell
    FROM load_records
)
SELECT record_id, cell.key AS column_name, batch_id, cell.value AS violation
FROM checked
WHERE violation IS NOT NULL
