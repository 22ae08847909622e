-- Ledger line ids delivered more than once, and whether the copies agree.
SELECT line_id, count(*) AS copies,
       count(DISTINCT (item_id, doc_type, reason, sale_date, qty, retail_price,
                       discounted_price, commission_pct)) = 1 AS identical
FROM sales_ledger GROUP BY line_id HAVING count(*) >= 2
