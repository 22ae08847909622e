-- Funnel orders and average order price per day and item.
WITH pairs AS (SELECT DISTINCT item_id, listing_id FROM listing WHERE listing_id IS NOT NULL)
SELECT f.dt, p.item_id, CAST(sum(f.orders) AS BIGINT) AS orders,
       CAST(sum(coalesce(f.order_amount, 0)) AS DECIMAL(38, 2)) AS amount,
       CAST(sum(coalesce(f.order_amount, 0)) AS DOUBLE) / sum(f.orders) AS price
FROM funnel_daily f JOIN pairs p ON f.listing_id = p.listing_id
WHERE f.orders > 0 GROUP BY ALL
