-- Sorted distinct values of the seven report filters from the catalog's goods.
WITH owners AS (
    SELECT group_code, max(manager_name) AS owner
    FROM group_owner WHERE manager_name IS NOT NULL GROUP BY group_code),
rows AS (
    SELECT a.business_group, a.department,
           coalesce(a.group_code, '') || ' ' || coalesce(a.group_name, '') AS "group",
           a.season, a.brand, o.owner, a.collection
    FROM assortment a
    JOIN item_master m ON a.item_id = m.item_id AND m.company = 'C01' AND m.item_kind = 'Goods'
    LEFT JOIN owners o ON a.group_code = o.group_code),
long AS (
    SELECT 'business_group' AS facet, business_group AS raw FROM rows
    UNION ALL SELECT 'department', department FROM rows
    UNION ALL SELECT 'group', "group" FROM rows
    UNION ALL SELECT 'season', season FROM rows
    UNION ALL SELECT 'brand', brand FROM rows
    UNION ALL SELECT 'owner', owner FROM rows
    UNION ALL SELECT 'collection', collection FROM rows),
vals AS (
    SELECT DISTINCT facet, regexp_replace(raw,
        '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$',
        '', 'g') AS value
    FROM long WHERE raw IS NOT NULL)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS position
FROM vals WHERE value <> ''
