-- Sizes, period, amounts, key coverage, repeated keys and orphans of the raw sources.
-- uses: orphan_claims
SELECT
    count(*) AS claim_rows,
    (SELECT count(*) FROM customers) AS customer_rows,
    (SELECT count(*) FROM products) AS product_rows,
    min(claim_date) AS min_claim_date,
    max(claim_date) AS max_claim_date,
    min(claim_amount) AS min_amount,
    max(claim_amount) AS max_amount,
    avg(claim_amount) AS avg_amount,
    sum(claim_amount) AS total_amount,
    count(*) FILTER (claim_amount < 0) AS negative_amounts,
    (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM claims)) AS distinct_claim_customers,
    (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers)) AS distinct_customer_ids,
    (SELECT count(*) FROM (SELECT 1 FROM claims GROUP BY claim_id HAVING count(*) > 1))
        AS duplicate_claim_ids,
    (SELECT count(*) FROM (SELECT 1 FROM customers GROUP BY customer_id HAVING count(*) > 1))
        AS duplicate_customer_ids,
    (
        SELECT count(*)
        FROM (SELECT 1 FROM products GROUP BY product_code, version HAVING count(*) > 1)
    ) AS duplicate_product_versions,
    count(*) FILTER (customer_id IS NULL) AS null_customer_id,
    (SELECT count(customer_id) FROM orphan_claims) AS dangling_claims,
    (SELECT count(*) FROM orphan_claims) AS orphan_claims
FROM claims
