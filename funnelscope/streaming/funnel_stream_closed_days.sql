-- Daily funnel totals over rows landing at most three days late, with the
-- number of later rows dropped.
WITH r AS (SELECT *, CAST(loaded_at AS DATE) - dt AS lag FROM funnel_daily)
SELECT dt, count(DISTINCT listing_id) FILTER (WHERE lag <= 3) AS listings,
       CAST(sum(coalesce(impressions, 0)) FILTER (WHERE lag <= 3) AS BIGINT) AS impressions,
       CAST(sum(coalesce(clicks, 0)) FILTER (WHERE lag <= 3) AS BIGINT) AS clicks,
       CAST(sum(coalesce(orders, 0)) FILTER (WHERE lag <= 3) AS BIGINT) AS orders,
       count(*) FILTER (WHERE lag > 3) AS dropped_rows
FROM r GROUP BY dt HAVING count(*) FILTER (WHERE lag <= 3) > 0
