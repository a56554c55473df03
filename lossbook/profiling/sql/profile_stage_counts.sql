-- Row counts from the sources to the fact.
-- uses: fact_claims
SELECT 'claims' AS stage, count(*) AS row_count FROM claims
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'customers_conformed', count(*) FROM customers_conformed
UNION ALL SELECT 'claims_enriched', count(*) FROM claims_enriched
UNION ALL SELECT 'fact_claims', count(*) FROM fact_claims
UNION ALL
SELECT 'claims_matched', count(*) FROM claims_enriched WHERE customer_match_status = 'MATCHED'
UNION ALL
SELECT 'claims_unmatched', count(*) FROM claims_enriched WHERE customer_match_status = 'UNMATCHED'
