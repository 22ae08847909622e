-- Weekly funnel totals and pooled rates per group over primary listings.
WITH items AS (
    SELECT item_id, coalesce(max(group_code), '') || ' ' || coalesce(max(group_name), '') AS group_label
    FROM assortment GROUP BY item_id),
prim AS (SELECT item_id, min(listing_id) AS listing_id FROM listing
         WHERE listing_id IS NOT NULL GROUP BY item_id),
agg AS (
    SELECT CAST(date_trunc('week', f.dt) AS DATE) AS week, i.group_label,
           count(DISTINCT i.item_id) AS items,
           CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions,
           CAST(sum(coalesce(clicks, 0)) AS BIGINT) AS clicks,
           CAST(sum(coalesce(orders, 0)) AS BIGINT) AS orders
    FROM funnel_daily f JOIN prim p ON f.listing_id = p.listing_id
    JOIN items i ON p.item_id = i.item_id GROUP BY ALL)
SELECT *, clicks / NULLIF(CAST(impressions AS DOUBLE), 0) AS ctr,
       orders / NULLIF(CAST(clicks AS DOUBLE), 0) AS cr
FROM agg
