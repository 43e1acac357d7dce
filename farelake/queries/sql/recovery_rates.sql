SELECT outcome, outcome IN ('transient', 'rate_limited') AS retryable,
    count(*) AS failures,
    count(recovered_by) AS recovered,
    (round(recovered * 10000 / failures) / 100)::DECIMAL(18, 2) AS recovered_pct,
    (round(sum(floor(epoch(recovered_at)) - floor(epoch(failed_at))) * 100 / recovered) / 100)
        ::DECIMAL(18, 2) AS avg_wait_seconds
FROM stream_failure_recovery
GROUP BY outcome
