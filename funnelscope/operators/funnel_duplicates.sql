-- Funnel days delivered more than once for a listing.
SELECT dt, listing_id, count(*) AS rows,
       count(DISTINCT (impressions, clicks, orders, order_amount, cart_adds, buyouts,
                       avg_price, loaded_at)) = 1 AS identical,
       CAST(sum(coalesce(impressions, 0)) - max(coalesce(impressions, 0)) AS BIGINT) AS extra_impressions
FROM funnel_daily GROUP BY dt, listing_id HAVING count(*) >= 2
