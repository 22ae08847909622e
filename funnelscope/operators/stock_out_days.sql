-- Zero-stock and missing snapshot days per item over the latest week.
WITH p AS (SELECT max(dt) AS e, max(dt) - INTERVAL 6 DAY AS s FROM funnel_daily),
d AS (SELECT item_id, dt, sum(coalesce(qty, 0)) AS q FROM stock_daily, p
      WHERE dt BETWEEN p.s AND p.e GROUP BY item_id, dt)
SELECT item_id, count(*) AS snapshot_days, count(*) FILTER (WHERE q = 0) AS zero_days,
       7 - count(*) AS missing_days,
       CAST(max(q) FILTER (WHERE dt = (SELECT e FROM p)) AS BIGINT) AS closing_stock
FROM d GROUP BY item_id
