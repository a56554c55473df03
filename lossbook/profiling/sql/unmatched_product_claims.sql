-- The claims that no product version covers, and why.
-- uses: fact_claims
WITH uncovered AS (
    SELECT
        *,
        (SELECT count(effective_date) FROM products_prepared p WHERE p.product_code = c.claim_type)
            AS candidates,
        (
            SELECT count(*)
            FROM products_prepared p
            WHERE p.product_code = c.claim_type AND p.effective_date > c.claim_date
        ) AS later_candidates
    FROM fact_claims c
    WHERE c.product_code IS NULL
)
SELECT
    claim_id,
    claim_type,
    claim_date,
    claim_amount,
    CASE
        WHEN candidates = 0 THEN 'UNKNOWN_PRODUCT'
        WHEN claim_date IS NULL THEN 'NO_DATE'
        WHEN later_candidates = candidates THEN 'BEFORE_FIRST'
        WHEN later_candidates > 0 THEN 'GAP'
        ELSE 'AFTER_LAST'
    END AS reason
FROM uncovered
