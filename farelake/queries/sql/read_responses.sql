WITH typed AS (
    SELECT line_text,
        CASE WHEN json_valid(line_text) THEN line_text END AS line,
        {
            'response_id': try_cast(line ->> 'response_id' AS BIGINT),
            'origin': line ->> 'origin',
            'destination': line ->> 'destination',
            'departure_date': try_strptime(line ->> 'departure_date', '%Y-%m-%d')::DATE,
            'run_date': try_strptime(line ->> 'run_date', '%Y-%m-%d')::DATE,
            'status': try_cast(line ->> 'status' AS INTEGER),
            'body': line ->> 'body',
            'error_class': line ->> 'error_class',
            'elapsed_ms': try_cast(line ->> 'elapsed_ms' AS INTEGER),
            'fetched_at': try_cast(line ->> 'fetched_at' AS TIMESTAMPTZ)
        } AS response
    FROM landing_lines
    WHERE trim(line_text, ' ') <> ''
),
judged AS (
    SELECT *, coalesce(
        json_type(line, 'response_id') LIKE '%BIGINT' AND response.response_id IS NOT NULL
        AND json_type(line, 'origin') = 'VARCHAR'
        AND json_type(line, 'destination') = 'VARCHAR'
        AND response.departure_date::VARCHAR = (line ->> 'departure_date')
        AND response.run_date::VARCHAR = (line ->> 'run_date')
        AND response.fetched_at IS NOT NULL
        AND regexp_matches(line ->> 'fetched_at', 'T.*[Z+-]')
        AND ((line ->> 'status') IS NULL OR (line -> 'status') = to_json(response.status))
        AND ((line ->> 'elapsed_ms') IS NULL
            OR (line -> 'elapsed_ms') = to_json(response.elapsed_ms))
        AND (response.body IS NULL OR json_type(line, 'body') = 'VARCHAR')
        AND (response.error_class IS NULL OR json_type(line, 'error_class') = 'VARCHAR'),
        false) AS is_good
    FROM typed
)
SELECT unnest(CASE WHEN is_good THEN response END), is_good,
    CASE WHEN NOT is_good THEN line_text END AS bad_line
FROM judged
