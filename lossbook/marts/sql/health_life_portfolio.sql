-- Health and life claims by tier, country and product.
-- uses: fact_claims
SELECT
    coalesce(tier, 'UNKNOWN') AS customer_tier,
    claim_country,
    product_code,
    product_name,
    count(claim_id) AS claim_count,
    sum(claim_amount) AS total_claim_amount,
    avg(claim_amount) AS average_claim_amount,
    count(*) FILTER (status = 'APPROVED') AS approved_claims,
    count(*) FILTER (status = 'REJECTED') AS rejected_claims,
    count(*) FILTER (status = 'PENDING') AS pending_claims,
    coalesce(round(
        (approved_claims / nullif(claim_count, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2
    ), 0)::DOUBLE AS approval_rate
FROM fact_claims
WHERE product_code IN ('HEALTH', 'LIFE')
GROUP BY customer_tier, claim_country, product_code, product_name
