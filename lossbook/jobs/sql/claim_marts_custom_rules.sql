-- The figures that business rules govern, under the regrouped rules.
-- uses: fact_gate
SELECT 'quality' AS section, 'invalid_status' AS item, count(*) AS value
FROM claims
WHERE status NOT IN ('APPROVED', 'REJECTED', 'IN_REVIEW')
UNION ALL
SELECT 'quality', 'invalid_claim_type', count(*)
FROM claims
WHERE claim_type NOT IN ('AUTO', 'HEALTH', 'HOME', 'LIFE', 'TRAVEL')
UNION ALL
SELECT 'quality', 'invalid_tier', count(tier) FROM customers
UNION ALL
SELECT *
FROM (
    SELECT 'kpi_summary', 'approved_claims', count(*) FROM fact_claims WHERE status = 'APPROVED'
    UNION ALL
    SELECT 'kpi_summary', 'rejected_claims', count(*) FROM fact_claims WHERE status = 'REJECTED'
    UNION ALL
    SELECT 'kpi_summary', 'pending_claims', count(*) FROM fact_claims WHERE status = 'IN_REVIEW'
    UNION ALL
    SELECT 'health_life_portfolio', coalesce(tier, 'UNRATED') AS item, count(claim_id)
    FROM fact_claims
    WHERE product_code IN ('HEALTH', 'LIFE', 'AUTO')
    GROUP BY item
    UNION ALL
    SELECT 'property_casualty_portfolio', product_code, count(claim_id)
    FROM fact_claims
    WHERE product_code IN ('HOME', 'TRAVEL')
    GROUP BY product_code
)
WHERE (SELECT passed FROM fact_gate)
