-- Net units per item code and day over one row per ledger line id.
WITH one AS (SELECT * FROM sales_ledger QUALIFY row_number() OVER (PARTITION BY line_id) = 1)
SELECT upper(trim(item_id)) AS item_code, sale_date, count(*) AS lines,
       CAST(sum(CASE WHEN doc_type = 'Sale' THEN coalesce(qty, 0)
                     WHEN doc_type = 'Return' THEN -coalesce(qty, 0) ELSE 0 END) AS BIGINT) AS net_units
FROM one GROUP BY ALL
