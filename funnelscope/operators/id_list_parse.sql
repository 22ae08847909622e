-- Distinct listing ids of the free-text requests, numbered by first occurrence.
WITH lists AS (
    SELECT line_no, regexp_extract_all(coalesce(text, ''), '\p{Nd}+') AS m FROM id_requests),
slots AS (SELECT line_no, m, unnest(range(1, len(m) + 1)) AS pos FROM lists),
runs AS (SELECT line_no, pos, m[pos] AS run FROM slots),
ids AS (
    SELECT line_no, pos,
           regexp_replace(translate(run, {{unicode_digit_table}}), '^0+([0-9])', '\1') AS listing_id
    FROM runs),
first AS (SELECT listing_id, min(line_no * 1000000 + pos) AS k FROM ids GROUP BY listing_id)
SELECT row_number() OVER (ORDER BY k) AS request_order, listing_id FROM first
