-- Count and value of delivered-to-buyer rows.
SELECT count(*) AS sales, CAST(sum(discounted_price) AS DECIMAL(38, 2)) AS revenue
FROM sales_ledger WHERE doc_type = 'Sale'
