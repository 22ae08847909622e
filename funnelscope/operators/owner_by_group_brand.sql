-- Owner of each item by group and by group and brand together.
WITH items AS (SELECT item_id, max(group_code) AS group_code, max(brand) AS brand
               FROM assortment GROUP BY item_id),
g AS (SELECT group_code, max(manager_name) AS o FROM group_owner
      WHERE manager_name IS NOT NULL GROUP BY group_code),
gb AS (SELECT group_code, brand, max(manager_name) AS o FROM group_owner
       WHERE manager_name IS NOT NULL GROUP BY group_code, brand)
SELECT i.item_id, i.group_code, i.brand, g.o AS owner_by_group, gb.o AS owner_by_brand
FROM items i LEFT JOIN g ON i.group_code = g.group_code
LEFT JOIN gb ON i.group_code = gb.group_code AND i.brand = gb.brand
