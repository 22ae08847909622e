-- Commission per item code and day: discounted price times commission percent.
SELECT upper(trim(item_id)) AS item_code, sale_date,
       CAST(sum(coalesce(discounted_price * commission_pct, 0)) / 100 AS DECIMAL(38, 6)) AS commission
FROM sales_ledger GROUP BY ALL
