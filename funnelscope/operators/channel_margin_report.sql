WITH b AS (
  SELECT CAST(date_trunc('week', day) AS DATE) AS week, sum(units) AS units, sum(result) AS margin
  FROM ({{settlement_daily_result}}) GROUP BY 1),
a AS (
  SELECT CAST(date_trunc('week', sale_date) AS DATE) AS week, sum(s * coalesce(quantity, 0)) AS units,
    sum(CAST(s * coalesce(payout, 0) - coalesce(delivery_cost, 0) AS DOUBLE) / (1 + CAST(vat_rate AS DOUBLE))) AS margin
  FROM (SELECT *, CASE doc_type WHEN 'Sale' THEN 1 WHEN 'Return' THEN -1 ELSE 0 END AS s FROM sales_detail) GROUP BY 1)
SELECT week, CAST(coalesce(a.units, 0) AS BIGINT) AS units_a, coalesce(a.margin, 0) AS margin_a,
  CASE WHEN a.units > 0 THEN a.margin / a.units END AS unit_margin_a,
  CAST(coalesce(b.units, 0) AS BIGINT) AS units_b, coalesce(b.margin, 0) AS margin_b,
  CASE WHEN b.units > 0 THEN b.margin / b.units END AS unit_margin_b
FROM a FULL JOIN b USING (week)
