-- Days with at least four times the mean volume of the 28 days before.
WITH daily AS (
    SELECT
        claim_type,
        claim_date::DATE AS claim_day,
        count(*) AS claim_rows,
        sum(claim_amount) AS total_claim_amount,
        count(DISTINCT customer_id) AS claimants
    FROM claims
    WHERE claim_type IS NOT NULL AND claim_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.claim_type,
    d.claim_day,
    d.claim_rows,
    coalesce(sum(p.claim_rows), 0)::BIGINT AS prior_28d_rows,
    d.total_claim_amount,
    d.claimants
FROM daily d
LEFT JOIN daily p
    ON p.claim_type = d.claim_type AND p.claim_day BETWEEN d.claim_day - 28 AND d.claim_day - 1
WHERE d.claim_rows >= 5 AND d.claim_day >= (SELECT min(claim_day) + 28 FROM daily)
GROUP BY ALL
HAVING 7 * d.claim_rows >= prior_28d_rows
