-- The headline figures of each portfolio.
-- uses: portfolio_rows
SELECT
    portfolio,
    count(product_code) AS mart_rows,
    coalesce(sum(claim_count), 0)::BIGINT AS total_claims,
    coalesce(sum(r.total_claim_amount), 0) AS total_claim_amount,
    coalesce(sum(r.total_claim_amount) / nullif(total_claims, 0), 0) AS average_claim,
    coalesce(sum(approved_claims), 0)::BIGINT AS total_approved,
    coalesce(total_approved / nullif(total_claims, 0) * 100, 0) AS approval_rate
FROM (VALUES ('health_life'), ('property_casualty')) p (portfolio)
LEFT JOIN portfolio_rows r USING (portfolio)
GROUP BY portfolio
