WITH failed AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER in_order AS pause_us
    FROM classified_calls
    WHERE outcome <> 'ok'
    WINDOW in_order AS (PARTITION BY origin, destination ORDER BY fetched_at)
),
starts AS (
    SELECT origin, destination, fetched_at FROM failed WHERE coalesce(pause_us > 600000000, true)
)
SELECT origin, destination, starts.fetched_at AS first_at, max(failed.fetched_at) AS last_at,
    count(*) AS failures, count(*) FILTER (retryable) AS retryable_failures
FROM failed
ASOF JOIN starts USING (origin, destination, fetched_at)
GROUP BY ALL
