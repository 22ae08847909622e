-- Weekly funnel totals and rates per item over all of its listings.
WITH pairs AS (SELECT DISTINCT item_id, listing_id FROM listing WHERE listing_id IS NOT NULL),
agg AS (
    SELECT CAST(date_trunc('week', f.dt) AS DATE) AS week, p.item_id,
           CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions,
           CAST(sum(coalesce(clicks, 0)) AS BIGINT) AS clicks,
           CAST(sum(coalesce(orders, 0)) AS BIGINT) AS orders
    FROM funnel_daily f JOIN pairs p ON f.listing_id = p.listing_id GROUP BY ALL)
SELECT *, clicks / NULLIF(CAST(impressions AS DOUBLE), 0) AS ctr,
       orders / NULLIF(CAST(clicks AS DOUBLE), 0) AS cr
FROM agg
