-- Period traffic on items' non-primary listings.
WITH pairs AS (SELECT DISTINCT item_id, listing_id FROM listing WHERE listing_id IS NOT NULL),
multi AS (SELECT item_id, count(*) AS listings, min(listing_id) AS primary_listing_id
          FROM pairs GROUP BY item_id HAVING count(*) >= 2),
totals AS (
    SELECT listing_id, sum(coalesce(impressions, 0)) AS impressions,
           sum(coalesce(clicks, 0)) AS clicks, sum(coalesce(orders, 0)) AS orders
    FROM funnel_daily
    WHERE dt BETWEEN (SELECT max(dt) - INTERVAL 6 DAY FROM funnel_daily) AND (SELECT max(dt) FROM funnel_daily)
    GROUP BY listing_id)
SELECT m.item_id, m.listings, m.primary_listing_id,
       CAST(coalesce(sum(t.impressions) FILTER (WHERE p.listing_id = m.primary_listing_id), 0) AS BIGINT) AS primary_impressions,
       CAST(coalesce(sum(t.impressions) FILTER (WHERE p.listing_id <> m.primary_listing_id), 0) AS BIGINT) AS secondary_impressions,
       CAST(coalesce(sum(t.clicks) FILTER (WHERE p.listing_id <> m.primary_listing_id), 0) AS BIGINT) AS secondary_clicks,
       CAST(coalesce(sum(t.orders) FILTER (WHERE p.listing_id <> m.primary_listing_id), 0) AS BIGINT) AS secondary_orders
FROM multi m JOIN pairs p ON m.item_id = p.item_id LEFT JOIN totals t ON p.listing_id = t.listing_id
GROUP BY m.item_id, m.listings, m.primary_listing_id
