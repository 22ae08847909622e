-- Days of stock cover per item stocked on the period end: closing stock over
-- the period's average daily funnel orders on all of the item's listings.
WITH p AS (SELECT max(dt) AS e, max(dt) - INTERVAL 6 DAY AS s FROM funnel_daily),
closing AS (SELECT item_id, sum(coalesce(qty, 0)) AS stock FROM stock_daily, p
            WHERE dt = p.e GROUP BY item_id),
pairs AS (SELECT DISTINCT item_id, listing_id FROM listing WHERE listing_id IS NOT NULL),
orders AS (SELECT pairs.item_id, sum(coalesce(f.orders, 0)) AS orders
           FROM funnel_daily f, p JOIN pairs ON f.listing_id = pairs.listing_id
           WHERE f.dt BETWEEN p.s AND p.e GROUP BY pairs.item_id)
SELECT c.item_id, CAST(c.stock AS BIGINT) AS stock, CAST(coalesce(o.orders, 0) AS BIGINT) AS orders,
       c.stock / NULLIF(coalesce(o.orders, 0) / 7.0, 0) AS cover_days
FROM closing c LEFT JOIN orders o ON c.item_id = o.item_id
