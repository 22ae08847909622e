SELECT office_name,
  CAST(coalesce(sum(CASE doc_type WHEN 'Sale' THEN quantity WHEN 'Return' THEN -quantity END), 0) AS BIGINT) AS units,
  coalesce(sum(CASE doc_type WHEN 'Sale' THEN payout WHEN 'Return' THEN -payout END), 0) AS payout,
  coalesce(sum(delivery_cost), 0) AS logistics
FROM sales_detail GROUP BY office_name
