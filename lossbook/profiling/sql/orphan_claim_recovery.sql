-- Where the record of each unknown claimant may be found.
-- uses: orphan_claims
WITH dangling AS (
    SELECT customer_id, count(*) AS claim_rows, sum(claim_amount) AS total_claim_amount
    FROM orphan_claims
    WHERE reason = 'DANGLING_ID'
    GROUP BY customer_id
), traced AS (
    SELECT
        *,
        (SELECT min(updated_at) FROM customer_updates u WHERE u.customer_id = d.customer_id)
            AS first_update_at,
        (
            SELECT count(*)
            FROM customers k
            WHERE k.customer_id IS NULL AND k.name = 'Customer_' || d.customer_id
        ) AS named_records
    FROM dangling d
)
SELECT
    *,
    CASE
        WHEN first_update_at IS NOT NULL THEN 'LATE_RECORD'
        WHEN named_records > 0 THEN 'CANONICAL_NAME'
        ELSE 'NONE'
    END AS recovery
FROM traced
