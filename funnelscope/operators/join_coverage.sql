-- Share of keys that find a partner across the main joins.
WITH c1 AS (SELECT DISTINCT listing_id AS k FROM funnel_daily WHERE listing_id IS NOT NULL),
c2 AS (SELECT DISTINCT item_id AS k FROM listing WHERE item_id IS NOT NULL),
c3 AS (SELECT DISTINCT upper(trim(item_id)) AS k FROM sales_ledger WHERE item_id IS NOT NULL),
c4 AS (SELECT DISTINCT item_id AS k FROM assortment WHERE item_id IS NOT NULL),
checks AS (
    SELECT 'funnel_listing' AS check_name, count(*) AS keys,
           count(*) FILTER (WHERE k IN (SELECT listing_id FROM listing WHERE listing_id IS NOT NULL)) AS matched FROM c1
    UNION ALL
    SELECT 'listing_item', count(*), count(*) FILTER (WHERE k IN (SELECT item_id FROM assortment)) FROM c2
    UNION ALL
    SELECT 'ledger_item', count(*), count(*) FILTER (WHERE k IN (SELECT upper(trim(item_id)) FROM assortment)) FROM c3
    UNION ALL
    SELECT 'catalog_listing', count(*), count(*) FILTER (WHERE k IN (SELECT item_id FROM listing WHERE listing_id IS NOT NULL)) FROM c4)
SELECT check_name, keys, matched, matched / NULLIF(CAST(keys AS DOUBLE), 0) AS share FROM checks
