WITH paired AS (
    SELECT origin, own.destination, own.day_change_usd AS own_change,
        round(sum(peer.day_change_usd) * 100 / count(*)) AS peer_cents
    FROM rolling_horizon_fares own
    JOIN rolling_horizon_fares peer USING (origin, days_ahead, run_date)
    WHERE peer.destination <> own.destination
        AND own.day_change_usd IS NOT NULL AND peer.day_change_usd IS NOT NULL
    GROUP BY origin, own.destination, days_ahead, run_date, own.day_change_usd
)
SELECT origin, destination, count(*) AS pairs,
    CASE WHEN count(DISTINCT own_change) > 1 AND count(DISTINCT peer_cents) > 1
        THEN corr(own_change, peer_cents) END AS correlation
FROM paired
GROUP BY origin, destination
HAVING pairs >= 10
