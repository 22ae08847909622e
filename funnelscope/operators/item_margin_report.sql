WITH newest AS (
  SELECT item_id, cost_date, arg_max(struct_pack(g := cost_gross, n := cost_net), extract_date) AS c
  FROM cost_extracts WHERE partner = 'Market A' GROUP BY item_id, cost_date),
known AS (
  SELECT item_id, cost_date, CASE WHEN c.n > 0 THEN CAST(c.n AS DOUBLE)
    ELSE CAST(c.g AS DOUBLE) / CASE WHEN cost_date < DATE '2026-01-01' THEN 1.2 ELSE 1.22 END END AS unit_cost
  FROM newest),
costs AS (FROM known WHERE unit_cost IS NOT NULL),
lines AS (
  SELECT d.*, CASE doc_type WHEN 'Sale' THEN 1 WHEN 'Return' THEN -1 ELSE 0 END AS s,
    coalesce(quantity, 0) AS q, coalesce(payout, 0) AS p, coalesce(delivery_cost, 0) AS l,
    CASE WHEN d.unit_cost > 0 THEN CAST(d.unit_cost AS DOUBLE) ELSE c.unit_cost END AS each
  FROM sales_detail d ASOF LEFT JOIN costs c ON d.item_id = c.item_id AND d.sale_date >= c.cost_date
  WHERE d.item_id IS NOT NULL),
weeks AS (
  SELECT CAST(date_trunc('week', sale_date) AS DATE) AS week, item_id, CAST(sum(s * q) AS BIGINT) AS units,
    sum(s * p) AS payout, sum(l) AS logistics, coalesce(sum(s * q * each), 0) AS cost,
    CAST(coalesce(sum(q) FILTER (s <> 0 AND each IS NULL), 0) AS BIGINT) AS uncosted_units,
    sum(CAST(s * p - l AS DOUBLE) / (1 + CAST(vat_rate AS DOUBLE))) AS money
  FROM lines GROUP BY 1, 2)
SELECT week, item_id, units, payout, logistics, cost, uncosted_units,
  CASE WHEN uncosted_units = 0 THEN money - cost END AS margin
FROM weeks
