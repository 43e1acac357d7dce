SELECT run_date,
    count(*) AS searches,
    count(*) FILTER (delay IS NULL) AS undated,
    count(*) FILTER (delay > 0) AS loaded_late,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) * 99 + 99) // 100] AS settled_after_days,
    max(delay) AS max_delay_days
FROM (
    SELECT run_date, (timezone('UTC', pulled_at)::DATE - run_date)::INTEGER AS delay
    FROM flight_searches
)
GROUP BY run_date
