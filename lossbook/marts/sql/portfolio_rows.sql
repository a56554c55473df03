-- The rows of both portfolio marts in one layout.
-- uses: health_life_portfolio, property_casualty_portfolio
SELECT
    portfolio, customer_tier, claim_country, risk_category, product_code, product_name,
    product_version, claim_count, total_claim_amount, average_claim_amount, approved_claims,
    rejected_claims, pending_claims, avg_premium, commission_rate, approval_rate,
    estimated_premium, estimated_commission
FROM (
    SELECT 'health_life' AS portfolio, * FROM health_life_portfolio
    UNION ALL BY NAME
    SELECT 'property_casualty' AS portfolio, * FROM property_casualty_portfolio
)
