SELECT * EXCLUDE (body), CASE WHEN outcome = 'ok' THEN md5(body) END AS payload_md5
FROM fetch_results
WHERE run_date = (SELECT max(run_date) FROM daily_runs)
