-- Claims far above the third quartile of their type and country.
WITH peers AS (
    SELECT
        claim_type,
        country,
        count(*) AS peer_rows,
        list_sort(list(claim_amount))[ceil(count(*) / 4)::BIGINT] AS q1,
        list_sort(list(claim_amount))[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM claims
    WHERE claim_amount > 0
    GROUP BY claim_type, country
    HAVING count(*) >= 20
)
SELECT
    c.claim_id, c.claim_type, c.country, c.claim_amount, peer_rows, q1, q3,
    q3 + 3 * (q3 - q1) AS upper_fence
FROM claims c
JOIN peers p
    ON p.claim_type IS NOT DISTINCT FROM c.claim_type AND p.country IS NOT DISTINCT FROM c.country
WHERE round(c.claim_amount, 2) > round(upper_fence, 2)
