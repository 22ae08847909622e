-- The newest card per card key over all usable landed pages.
WITH {{card_ctes}}
SELECT card_key,
       arg_max(photos, page_no * 1000000 + pos) AS photos,
       arg_max(created_at, page_no * 1000000 + pos) AS created_at,
       arg_max(page_no, page_no * 1000000 + pos) AS page_no
FROM card_fields WHERE card_key IS NOT NULL GROUP BY card_key
