-- Each requested id's raw photo count from its first landed card, or missing.
WITH req AS ({{id_list_parse}}),
{{card_ctes}},
first_cards AS (
    SELECT card_key, arg_min(photos, page_no * 1000000 + pos) AS photos
    FROM card_fields WHERE card_key IS NOT NULL GROUP BY card_key)
SELECT r.request_order, r.listing_id,
       CASE WHEN f.card_key IS NULL THEN 'missing' ELSE 'found' END AS status,
       CAST(f.photos AS INTEGER) AS photo_count
FROM req r LEFT JOIN first_cards f ON r.listing_id = f.card_key
