-- Top-level card fields and how many cards carry each.
WITH {{card_ctes}},
keys AS (SELECT unnest(json_keys(card)) AS field FROM card_rows WHERE json_type(card) = 'OBJECT')
SELECT field, count(*) AS cards,
       lower(field) LIKE '%created%' OR lower(field) LIKE '%updated%' OR lower(field) = 'date' AS date_like
FROM keys GROUP BY field
