-- Net GMV per item code and day: retail price of sales minus that of returns.
SELECT upper(trim(item_id)) AS item_code, sale_date,
       CAST(sum(CASE WHEN doc_type = 'Sale' THEN coalesce(retail_price, 0)
                     WHEN doc_type = 'Return' THEN -coalesce(retail_price, 0) ELSE 0 END)
            AS DECIMAL(38, 2)) AS net_gmv
FROM sales_ledger GROUP BY ALL
