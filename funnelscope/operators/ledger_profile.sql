-- Ledger rows, distinct lines and units per document type and reason.
SELECT doc_type, reason, count(*) AS rows, count(DISTINCT line_id) AS lines,
       CAST(sum(coalesce(qty, 0)) AS BIGINT) AS units
FROM sales_ledger GROUP BY ALL
