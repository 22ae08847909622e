-- Funnel rows landing late per funnel day.
WITH r AS (SELECT dt, impressions, CAST(loaded_at AS DATE) - dt AS lag FROM funnel_daily)
SELECT dt, count(*) AS rows, CAST(max(lag) AS INTEGER) AS max_lag_days,
       count(*) FILTER (WHERE lag > 1) AS late_rows,
       CAST(coalesce(sum(coalesce(impressions, 0)) FILTER (WHERE lag > 1), 0) AS BIGINT) AS late_impressions,
       coalesce(sum(coalesce(impressions, 0)) FILTER (WHERE lag > 1), 0)
         / NULLIF(CAST(sum(coalesce(impressions, 0)) AS DOUBLE), 0) AS late_share
FROM r GROUP BY dt
