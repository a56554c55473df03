-- Each customer's claims in episodes that are more than 720 hours apart.
WITH marked AS (
    SELECT
        *,
        claim_date > lag(claim_date) OVER (PARTITION BY customer_id ORDER BY claim_date)
            + INTERVAL 720 HOURS AS after_quiet_spell
    FROM claims
    WHERE customer_id IS NOT NULL AND claim_date IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) FILTER (after_quiet_spell) OVER (PARTITION BY customer_id ORDER BY claim_date)
            AS episode
    FROM marked
)
SELECT
    customer_id,
    min(claim_date) AS first_claim_at,
    max(claim_date) AS last_claim_at,
    count(*) AS claim_rows,
    sum(claim_amount) AS total_claim_amount
FROM numbered
GROUP BY customer_id, episode
