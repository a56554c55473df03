WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       -- Five hexadecimal digits make four of base 32.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((CAST('0x' || substr(sha1(payload), 1 + 5 * (n // 4), 5) AS BIGINT)
                     >> (15 - 5 * (n % 4))) & 31)
           ] FOR n IN range(32)
       ], '') AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
