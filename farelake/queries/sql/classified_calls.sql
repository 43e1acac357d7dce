-- One row per distinct response, with all its columns and its outcome.
WITH parsed AS (
    SELECT *,
        CASE WHEN json_valid(body) THEN body END AS document,
        json_type(document, '$.error') AS error_type
    FROM (SELECT DISTINCT * FROM search_responses)
)
SELECT * EXCLUDE (document, error_type),
    CASE WHEN error_class IN ('connection', 'timeout', 'broken_body') THEN 'transient'
        WHEN error_class IS NOT NULL OR status IS NULL THEN 'transport_error'
        WHEN status = 429 THEN 'rate_limited'
        WHEN status = 400 THEN 'bad_request'
        WHEN status BETWEEN 400 AND 599 THEN 'http_error'
        WHEN document IS NULL THEN 'bad_json'
        WHEN error_type IS NOT NULL THEN 'api_error'
        ELSE 'ok' END AS outcome,
    outcome IN ('transient', 'rate_limited') AS retryable,
    CASE WHEN outcome IN ('transient', 'transport_error') THEN error_class
        WHEN outcome IN ('rate_limited', 'http_error') THEN status::VARCHAR
        WHEN error_type = 'VARCHAR' THEN document ->> '$.error'
        WHEN outcome = 'bad_request' AND error_type IS NULL THEN body END AS detail
FROM parsed
