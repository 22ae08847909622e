-- Subject (group name) and parent (department) per listed item code.
SELECT DISTINCT upper(trim(a.item_id)) AS item_code, a.group_name AS subject_name,
       a.department AS parent_name
FROM listing l JOIN assortment a ON l.item_id = a.item_id
WHERE l.listing_id IS NOT NULL AND a.group_name IS NOT NULL
