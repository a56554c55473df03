-- The claim columns of the fact after the feed has been applied.
-- uses: claims_upsert, products_prepared
SELECT claim_id, customer_id, claim_date::DATE AS claim_date, claim_amount, country AS claim_country
FROM claims_upsert c
LEFT JOIN products_prepared p
    ON p.product_code = c.claim_type
    AND c.claim_date::DATE BETWEEN p.effective_date AND coalesce(p.end_date, 'infinity')
