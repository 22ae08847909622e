-- Latest snapshot day and its stock per item.
WITH d AS (SELECT item_id, dt, sum(coalesce(qty, 0)) AS q FROM stock_daily GROUP BY item_id, dt)
SELECT item_id, max(dt) AS latest_dt, CAST(arg_max(q, dt) AS BIGINT) AS stock FROM d GROUP BY item_id
