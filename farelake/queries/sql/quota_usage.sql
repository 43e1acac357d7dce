WITH numbered AS (
    SELECT *, make_timestamp(epoch_us(fetched_at))::DATE AS call_date,
        row_number() OVER (
            PARTITION BY origin, destination, departure_date, run_date, outcome
            ORDER BY fetched_at, response_id
        ) AS place
    FROM classified_calls
)
SELECT call_date,
    count(*) AS calls,
    count(*) FILTER (outcome = 'ok' AND place = 1) AS useful_calls,
    count(*) FILTER (outcome = 'ok' AND place > 1) AS repeat_calls,
    count(*) FILTER (outcome <> 'ok') AS failed_calls,
    (sum(count(*)) OVER month_so_far)::BIGINT AS month_to_date,
    greatest(month_to_date - 250, 0) AS over_quota
FROM numbered
GROUP BY call_date
WINDOW month_so_far AS (PARTITION BY date_trunc('month', call_date) ORDER BY call_date)
