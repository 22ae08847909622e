-- Deliveries, returns, reversals and net units per operation day.
SELECT sale_date AS operation_date,
       count(*) FILTER (WHERE doc_type = 'Sale') AS deliveries,
       count(*) FILTER (WHERE doc_type = 'Return' AND reason = 'Return') AS returns,
       count(*) FILTER (WHERE doc_type = 'Return' AND reason IS DISTINCT FROM 'Return') AS reversals,
       count(*) FILTER (WHERE doc_type = 'Sale')
         - count(*) FILTER (WHERE doc_type = 'Return') AS net_units
FROM sales_ledger WHERE doc_type IN ('Sale', 'Return') GROUP BY ALL
