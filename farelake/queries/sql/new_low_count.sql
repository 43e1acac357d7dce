SELECT count(*) AS n
FROM price_trends
WHERE is_new_low
