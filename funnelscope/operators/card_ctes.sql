triaged AS (
    SELECT page_no, http_status, body,
           CASE WHEN http_status IN (408, 429, 500, 502, 503, 504) THEN 'retryable'
                WHEN http_status < 200 OR http_status > 299 THEN 'fatal'
                WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
                WHEN json_extract_string(body, '$.error') = 'true'
                     AND lower(coalesce(json_extract_string(body, '$.errorText'), '')) LIKE '%timeout%'
                     THEN 'retryable'
                WHEN json_extract_string(body, '$.error') = 'true' THEN 'fatal'
                ELSE 'ok' END AS status
    FROM card_pages
),
card_slots AS (
    SELECT page_no, body,
           unnest(range(CAST(json_array_length(body, '$.cards') AS BIGINT))) AS pos
    FROM triaged WHERE status = 'ok' AND json_type(body, '$.cards') = 'ARRAY'
),
card_rows AS (
    SELECT page_no, pos, json_extract(body, '$.cards[' || pos || ']') AS card FROM card_slots
),
card_fields AS (
    SELECT page_no, pos, trim(json_extract_string(card, '$.nmID')) AS card_key,
           CASE WHEN json_type(card, '$.photos') = 'ARRAY'
                THEN CAST(json_array_length(card, '$.photos') AS INTEGER) ELSE 0 END AS photos,
           coalesce(json_extract_string(card, '$.createdAt'), '') AS created_at
    FROM card_rows
),
latest_cards AS (
    SELECT card_key,
           arg_max(photos, page_no * 1000000 + pos) AS photos,
           arg_max(created_at, page_no * 1000000 + pos) AS created_at
    FROM card_fields WHERE card_key IS NOT NULL GROUP BY card_key
)
