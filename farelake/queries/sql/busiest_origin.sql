SELECT origin
FROM flight_searches
GROUP BY ALL
ORDER BY count(*) DESC, origin
LIMIT 1
