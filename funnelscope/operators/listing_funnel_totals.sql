-- Funnel totals per listing over the week ending on the latest funnel day.
SELECT listing_id, count(DISTINCT dt) AS days,
       CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions,
       CAST(sum(coalesce(clicks, 0)) AS BIGINT) AS clicks,
       CAST(sum(coalesce(orders, 0)) AS BIGINT) AS orders,
       CAST(sum(coalesce(cart_adds, 0)) AS BIGINT) AS cart_adds,
       CAST(sum(coalesce(buyouts, 0)) AS BIGINT) AS buyouts,
       CAST(sum(coalesce(order_amount, 0)) AS DECIMAL(38, 2)) AS order_amount
FROM funnel_daily
WHERE dt BETWEEN (SELECT max(dt) - INTERVAL 6 DAY FROM funnel_daily) AND (SELECT max(dt) FROM funnel_daily)
GROUP BY listing_id
