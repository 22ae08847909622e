-- Final funnel totals per day and listing once every row has landed.
SELECT dt, listing_id, count(*) AS rows,
       CAST(sum(coalesce(impressions, 0)) AS BIGINT) AS impressions,
       CAST(sum(coalesce(clicks, 0)) AS BIGINT) AS clicks,
       CAST(sum(coalesce(orders, 0)) AS BIGINT) AS orders,
       max(loaded_at) AS last_loaded_at
FROM funnel_daily GROUP BY dt, listing_id
