-- The rows of the customer mart that the claim feed changes.
-- uses: customer_summary, current_fact_rows
WITH refreshed AS (
    SELECT
        customer_id,
        claim_country,
        count(claim_id) AS claim_count,
        sum(claim_amount) AS total_claim_amount,
        max(claim_date) AS latest_claim_date
    FROM current_fact_rows
    GROUP BY ALL
)
SELECT
    coalesce(b.customer_id, a.customer_id) AS customer_id,
    coalesce(b.claim_country, a.claim_country) AS claim_country,
    CASE
        WHEN b.claim_count IS NULL THEN 'INSERTED'
        WHEN a.claim_count IS NULL THEN 'DELETED'
        ELSE 'UPDATED'
    END AS change,
    b.claim_count AS claims_before,
    a.claim_count AS claims_after,
    b.total_claim_amount AS amount_before,
    a.total_claim_amount AS amount_after,
    b.latest_claim_date AS latest_before,
    a.latest_claim_date AS latest_after
FROM customer_summary b
FULL JOIN refreshed a
    ON a.customer_id IS NOT DISTINCT FROM b.customer_id
    AND a.claim_country IS NOT DISTINCT FROM b.claim_country
WHERE a.claim_count IS DISTINCT FROM b.claim_count
    OR a.latest_claim_date IS DISTINCT FROM b.latest_claim_date
    OR round(a.total_claim_amount, 2) IS DISTINCT FROM round(b.total_claim_amount, 2)
