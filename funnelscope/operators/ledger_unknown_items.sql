-- Ledger item codes that match no catalog code.
SELECT upper(trim(item_id)) AS item_code, count(*) AS rows,
       min(sale_date) AS first_date, max(sale_date) AS last_date
FROM sales_ledger l
WHERE NOT EXISTS (SELECT 1 FROM assortment a
                  WHERE upper(trim(a.item_id)) = upper(trim(l.item_id)))
GROUP BY ALL
