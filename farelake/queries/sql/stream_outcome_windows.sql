SELECT to_timestamp(epoch_us(fetched_at) // 900000000 * 900) AS window_start,
    count(*) AS calls,
    count(*) FILTER (outcome <> 'ok') AS failed,
    count(*) FILTER (outcome = 'rate_limited') AS rate_limited,
    (round(failed * 10000 / calls) / 100)::DECIMAL(18, 2) AS failed_pct,
    max(elapsed_ms) AS max_elapsed_ms
FROM classified_calls
GROUP BY window_start
