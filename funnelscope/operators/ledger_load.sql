WITH lines AS (SELECT DISTINCT ON (line_id) *, upper(trim(item_id, ' ')) AS item_code FROM sales_ledger),
codes AS (SELECT DISTINCT upper(trim(item_id, ' ')) AS code FROM assortment)
SELECT line_id, sale_date, item_code,
  CASE doc_type WHEN 'Sale' THEN qty WHEN 'Return' THEN -qty ELSE 0 END AS units,
  CASE doc_type WHEN 'Sale' THEN retail_price WHEN 'Return' THEN -retail_price ELSE 0 END AS gmv,
  CASE WHEN doc_type IS NULL OR doc_type NOT IN ('Sale', 'Return') THEN 'other' WHEN coalesce(item_code, '') = '' THEN 'no_item'
    WHEN code IS NULL THEN 'unknown_item' WHEN coalesce(qty, 0) < 1 THEN 'no_quantity' ELSE 'loaded' END AS status
FROM lines LEFT JOIN codes ON code = item_code
