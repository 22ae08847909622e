-- Gross accruals and revenue without VAT per operation day.
SELECT sale_date AS operation_date,
       CAST(sum(CASE WHEN doc_type = 'Return' THEN -(qty * discounted_price)
                     ELSE qty * discounted_price END) AS DECIMAL(38, 2)) AS accrual_gross,
       CAST(sum(CASE WHEN doc_type = 'Return' THEN -(qty * discounted_price)
                     ELSE qty * discounted_price END) AS DOUBLE)
         / (1 + CASE WHEN sale_date >= DATE '2026-01-01' THEN 0.22 ELSE 0.20 END) AS revenue_ex_vat
FROM sales_ledger WHERE doc_type IN ('Sale', 'Return') GROUP BY sale_date
