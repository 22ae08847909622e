SELECT operation_date, coalesce(sum(amount), 0) AS acquiring, count(DISTINCT posting_number) AS postings
FROM settlement_ops
WHERE operation_type = 'Acquiring'
  AND posting_number IN (SELECT posting_number FROM settlement_ops WHERE operation_type = 'Delivery' AND posting_number IS NOT NULL)
GROUP BY operation_date
