-- Fact rows per claim type and product version.
-- uses: fact_claims
SELECT claim_type, product_version, count(*) AS row_count
FROM fact_claims
GROUP BY ALL
