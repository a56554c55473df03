-- The fact reconciled with the raw claims, under the live products and under the drafts.
-- uses: version_matches, customers_conformed
WITH repeated AS (
    SELECT source FROM version_matches GROUP BY source, claim_id HAVING count(*) > 1
), counts AS (
    SELECT
        s.source,
        count(claim_row) AS fact_row_count,
        (SELECT count(*) FROM claims) AS raw_claim_count,
        (SELECT count(*) FROM repeated r WHERE r.source = s.source) AS duplicate_claim_ids,
        count(claim_row) FILTER (m.product_code IS NULL) AS unmatched_products,
        count(claim_row) FILTER (k.customer_id IS NULL) AS unmatched_customers
    FROM (VALUES ('products'), ('product_drafts')) s (source)
    LEFT JOIN version_matches m ON m.source = s.source
    LEFT JOIN customers_conformed k ON k.customer_id = m.customer_id
    GROUP BY s.source
)
SELECT
    source,
    fact_row_count,
    raw_claim_count,
    fact_row_count = raw_claim_count AS row_count_reconciliation,
    duplicate_claim_ids,
    unmatched_products,
    unmatched_customers,
    row_count_reconciliation AND duplicate_claim_ids = 0 AS gate_passed
FROM counts
