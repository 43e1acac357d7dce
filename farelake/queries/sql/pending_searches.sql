SELECT *
FROM search_grid
ANTI JOIN flight_searches USING (origin, destination, departure_date, run_date)
