SELECT * EXCLUDE (rows_checked)
FROM check_results
