SELECT regexp_replace(replace(node.fullkey, '"', ''), '\[\d+\]', '[]', 'g') AS json_path,
    CASE WHEN node.type = 'VARCHAR' THEN 'string'
        WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(node.type) END AS json_type,
    count(*) AS occurrences,
    count(DISTINCT search_id) AS searches,
    min(run_date) AS first_run_date,
    max(run_date) AS last_run_date
FROM flight_searches, json_tree(CASE WHEN json_valid(raw_payload) THEN raw_payload END) node
GROUP BY ALL
