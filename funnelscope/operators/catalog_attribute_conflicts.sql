-- Items whose catalog rows disagree on an attribute.
WITH long AS (
    SELECT item_id, 'business_group' AS attribute, business_group AS value FROM assortment
    UNION ALL SELECT item_id, 'department' AS attribute, department AS value FROM assortment
    UNION ALL SELECT item_id, 'group_code' AS attribute, group_code AS value FROM assortment
    UNION ALL SELECT item_id, 'group_name' AS attribute, group_name AS value FROM assortment
    UNION ALL SELECT item_id, 'season' AS attribute, season AS value FROM assortment
    UNION ALL SELECT item_id, 'brand' AS attribute, brand AS value FROM assortment
    UNION ALL SELECT item_id, 'buyer' AS attribute, buyer AS value FROM assortment
    UNION ALL SELECT item_id, 'collection' AS attribute, collection AS value FROM assortment)
SELECT item_id, attribute,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS values,
       max(value) AS chosen
FROM long GROUP BY item_id, attribute
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) >= 2
