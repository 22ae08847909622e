-- Units, revenue and average price per item code and day over sale documents.
SELECT upper(trim(item_id)) AS item_code, sale_date,
       CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(retail_price) AS DECIMAL(38, 2)) AS revenue,
       CAST(sum(retail_price) AS DOUBLE) / NULLIF(CAST(sum(qty) AS DOUBLE), 0) AS avg_price
FROM sales_ledger WHERE doc_type = 'Sale' GROUP BY ALL
