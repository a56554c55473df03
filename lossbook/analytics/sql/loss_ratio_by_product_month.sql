-- Approved amounts over estimated premium, by month and year to date.
-- uses: fact_claims
SELECT
    *,
    approved_amount / nullif(estimated_premium, 0) AS loss_ratio,
    sum(approved_amount) OVER ytd / nullif(sum(estimated_premium) OVER ytd, 0) AS ytd_loss_ratio
FROM (
    SELECT
        product_code,
        strftime(claim_date, '%Y-%m') AS claim_month,
        coalesce(sum(avg_premium) FILTER (claim_id IS NOT NULL), 0)::BIGINT AS estimated_premium,
        coalesce(sum(claim_amount) FILTER (status = 'APPROVED'), 0) AS approved_amount
    FROM fact_claims
    WHERE product_code IS NOT NULL
    GROUP BY ALL
)
WINDOW ytd AS (PARTITION BY product_code, split_part(claim_month, '-', 1) ORDER BY claim_month)
