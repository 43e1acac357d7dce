SELECT search_id AS value, count(*) AS n_records
FROM load_records
GROUP BY ALL
HAVING count(search_id) > 1
