-- The elements of both lists with what staging would do with each.
SELECT *,
    CASE WHEN malformed THEN 'malformed'
        WHEN price_usd IS NULL OR price_usd <= 0 THEN 'unpriced'
        WHEN offer_pos > min(offer_pos) OVER same_offer THEN 'duplicate'
        ELSE 'staged' END AS fate
FROM (SELECT *, bad_price OR bad_duration OR bad_flights AS malformed FROM listed_offers)
WINDOW same_offer AS (PARTITION BY search_id, list_name, airline, price_usd, malformed)
