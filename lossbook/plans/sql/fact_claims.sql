-- Every claim with its customer, once per product version in force or once without any.
-- uses: claims_enriched, products_prepared
SELECT
    c.*,
    p.product_code,
    p.product_name,
    p.avg_premium,
    p.commission_rate,
    p.risk_category,
    p.effective_date AS product_effective_date,
    p.end_date AS product_end_date,
    p.version AS product_version,
    p.is_current AS product_is_current
FROM claims_enriched c
LEFT JOIN products_prepared p
    ON p.product_code = c.claim_type
    AND c.claim_date BETWEEN p.effective_date AND coalesce(p.end_date, 'infinity')
