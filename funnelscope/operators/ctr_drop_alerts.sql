WITH days AS (
  SELECT dt, listing_id, coalesce(sum(impressions), 0) AS i, coalesce(sum(clicks), 0) AS c FROM funnel_daily GROUP BY ALL),
based AS (
  SELECT a.dt, a.listing_id, a.i, a.c, sum(b.i) AS bi, sum(b.c) AS bc
  FROM days a JOIN days b ON a.listing_id = b.listing_id AND b.dt BETWEEN a.dt - 28 AND a.dt - 1 GROUP BY ALL)
SELECT dt, listing_id, CAST(i AS BIGINT) AS impressions, CAST(c AS BIGINT) AS clicks, c / i AS ctr, bc / bi AS base_ctr,
  bc / bi * i - c AS lost_clicks
FROM based WHERE i >= 1200 AND bi >= 1200 AND c / i < 0.5 * (bc / bi)
