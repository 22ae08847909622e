-- Closing stock, listed sizes and in-stock sizes per snapshot day and item.
SELECT dt, item_id, CAST(sum(coalesce(qty, 0)) AS BIGINT) AS stock,
       greatest(count(DISTINCT CASE WHEN trim(size_id) <> '' THEN size_id END), 1) AS listed_sizes,
       CASE WHEN count(DISTINCT CASE WHEN qty > 0 AND trim(size_id) <> '' THEN size_id END) > 0
            THEN count(DISTINCT CASE WHEN qty > 0 AND trim(size_id) <> '' THEN size_id END)
            WHEN count(*) FILTER (WHERE qty > 0) > 0 THEN 1 ELSE 0 END AS in_stock_sizes
FROM stock_daily GROUP BY dt, item_id
