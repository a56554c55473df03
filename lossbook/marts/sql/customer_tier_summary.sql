-- Claims, lifetime value and claimants per customer tier.
-- uses: fact_claims
SELECT
    coalesce(tier, 'UNKNOWN') AS customer_tier,
    count(claim_id) AS claim_count,
    sum(claim_amount) AS total_claim_amount,
    avg(claim_amount) AS average_claim_amount,
    avg(lifetime_value) AS average_customer_lifetime_value,
    count(DISTINCT customer_id) AS unique_customers,
    coalesce(round(
        (claim_count / nullif(unique_customers, 0))::VARCHAR::DECIMAL(38, 20), 2
    ), 0)::DOUBLE AS claims_per_customer
FROM fact_claims
GROUP BY customer_tier
