-- Landed card pages sorted into ok, malformed, retryable and fatal.
WITH {{card_ctes}}
SELECT page_no, http_status, status,
       CASE WHEN status = 'ok' THEN
            CAST(CASE WHEN json_type(body, '$.cards') = 'ARRAY'
                      THEN json_array_length(body, '$.cards') ELSE 0 END AS INTEGER) END AS card_count
FROM triaged
