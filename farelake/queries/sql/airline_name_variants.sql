-- Unlike the query's collation, this does not equate the wide and narrow forms of a letter.
WITH spellings AS (
    SELECT airline, nfc_normalize(lower(trim(airline, ' '))) AS folded, count(*) AS offers
    FROM staged_offers
    GROUP BY airline
)
SELECT own.airline, first(other.airline ORDER BY other.offers DESC, other.airline) AS usual_name,
    own.offers
FROM spellings own
JOIN spellings other USING (folded)
GROUP BY own.airline, own.offers
HAVING usual_name <> own.airline
