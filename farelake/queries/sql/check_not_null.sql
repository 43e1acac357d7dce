SELECT column_name, failures
FROM (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS([
            'search_id', 'origin', 'destination', 'departure_date', 'run_date', 'raw_payload']))
        FROM load_records
    ) ON COLUMNS(*) INTO NAME column_name VALUE failures
)
