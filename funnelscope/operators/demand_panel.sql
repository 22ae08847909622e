WITH pairs AS (SELECT DISTINCT item_id, listing_id FROM listing WHERE listing_id IS NOT NULL),
sales AS (
  SELECT item_id, dt, sum(orders) AS orders, CAST(sum(coalesce(order_amount, 0)) AS DOUBLE) / sum(orders) AS price
  FROM funnel_daily JOIN pairs USING (listing_id) WHERE orders > 0 GROUP BY ALL),
days AS (
  SELECT item_id, CAST(unnest(generate_series(min(dt), (SELECT max(dt) FROM funnel_daily), INTERVAL 1 DAY)) AS DATE) AS dt
  FROM sales GROUP BY item_id),
traffic AS (SELECT item_id, dt, sum(impressions) AS impressions FROM funnel_daily JOIN pairs USING (listing_id) GROUP BY ALL),
stocked AS (SELECT item_id, dt, coalesce(sum(qty), 0) AS stock FROM stock_daily GROUP BY ALL)
SELECT d.item_id, d.dt, CAST(CASE WHEN s.dt = d.dt THEN s.orders ELSE 0 END AS BIGINT) AS orders, s.price,
  d.dt - s.dt AS price_age, CAST(coalesce(t.impressions, 0) AS BIGINT) AS impressions, CAST(k.stock AS BIGINT) AS stock
FROM days d ASOF JOIN sales s ON d.item_id = s.item_id AND d.dt >= s.dt
LEFT JOIN traffic t ON t.item_id = d.item_id AND t.dt = d.dt LEFT JOIN stocked k ON k.item_id = d.item_id AND k.dt = d.dt
