-- Every claim with its conformed customer.
-- uses: customers_conformed
SELECT
    c.claim_id,
    c.customer_id,
    c.claim_date::DATE AS claim_date,
    c.claim_type,
    c.claim_amount,
    c.status,
    c.country AS claim_country,
    k.name AS customer_name,
    k.country AS customer_country,
    k.registration_date,
    k.tier,
    k.lifetime_value,
    CASE WHEN k.customer_id IS NULL THEN 'UNMATCHED' ELSE 'MATCHED' END AS customer_match_status
FROM claims c
LEFT JOIN customers_conformed k ON k.customer_id = c.customer_id
