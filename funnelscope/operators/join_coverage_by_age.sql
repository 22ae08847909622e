WITH seen AS (
  SELECT 'funnel_listing' AS check_name, CAST(listing_id AS VARCHAR) AS k, dt AS day FROM funnel_daily
  UNION ALL SELECT 'ledger_item', upper(trim(item_id)), sale_date FROM sales_ledger
  UNION ALL SELECT 'posting_delivery', posting_number, operation_date FROM settlement_ops WHERE operation_type = 'Acquiring'),
partners AS (
  SELECT DISTINCT 'funnel_listing' AS check_name, CAST(listing_id AS VARCHAR) AS k FROM listing
  UNION SELECT 'ledger_item', upper(trim(item_id)) FROM assortment
  UNION SELECT 'posting_delivery', posting_number FROM settlement_ops WHERE operation_type = 'Delivery'),
latest AS (SELECT check_name, max(day) AS newest FROM seen WHERE k IS NOT NULL GROUP BY 1),
keys AS (SELECT check_name, k, min(day) AS first FROM seen WHERE k IS NOT NULL GROUP BY 1, 2),
aged AS (
  SELECT check_name, CASE WHEN newest - first <= 7 THEN 'fresh' ELSE 'older' END AS age, p.k IS NOT NULL AS hit
  FROM keys JOIN latest USING (check_name) LEFT JOIN partners p USING (check_name, k)),
rows AS (SELECT DISTINCT check_name, age FROM (SELECT unnest(['funnel_listing', 'ledger_item', 'posting_delivery']) AS check_name),
         (SELECT unnest(['fresh', 'older']) AS age))
SELECT check_name, age, count(hit) AS keys, count(*) FILTER (hit) AS matched, count(*) FILTER (hit) / nullif(count(hit), 0) AS share
FROM rows LEFT JOIN aged USING (check_name, age) GROUP BY 1, 2
