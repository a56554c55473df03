-- Claim totals per customer and country of the loss.
-- uses: fact_claims
SELECT
    customer_id,
    customer_name,
    tier,
    claim_country,
    count(claim_id) AS claim_count,
    sum(claim_amount) AS total_claim_amount,
    avg(claim_amount) AS average_claim_amount,
    max(claim_date) AS latest_claim_date,
    any_value(lifetime_value) AS lifetime_value
FROM fact_claims
GROUP BY customer_id, customer_name, tier, claim_country
