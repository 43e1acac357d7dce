SELECT response_id, origin, destination, departure_date, run_date, outcome, retryable, detail
FROM classified_calls
