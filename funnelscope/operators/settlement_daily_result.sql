WITH delivered AS (SELECT DISTINCT posting_number FROM settlement_ops WHERE operation_type = 'Delivery'),
days AS (
  SELECT operation_date AS day,
    CAST(sum(CASE operation_type WHEN 'Delivery' THEN 1 WHEN 'Client return' THEN -1
             WHEN 'Delivery reversal' THEN -1 ELSE 0 END) AS BIGINT) AS units,
    coalesce(sum(accruals) FILTER (operation_type IN ('Delivery', 'Client return', 'Delivery reversal')), 0) AS revenue,
    coalesce(sum(sale_commission) FILTER (operation_type IN ('Delivery', 'Client return', 'Delivery reversal')), 0) AS commission,
    coalesce(sum(amount) FILTER (operation_type = 'Acquiring'
             AND posting_number IN (FROM delivered WHERE posting_number IS NOT NULL)), 0) AS acquiring,
    coalesce(-sum(amount) FILTER (operation_type = 'Promotion'), 0) AS spent,
    CASE WHEN operation_date < DATE '2026-01-01' THEN 1.2 ELSE 1.22 END AS vat
  FROM settlement_ops GROUP BY operation_date)
SELECT day, units, revenue, commission, acquiring, CAST(spent AS DOUBLE) / vat AS promotion,
  CAST(revenue + commission + acquiring AS DOUBLE) / vat - CAST(spent AS DOUBLE) / vat AS result
FROM days
