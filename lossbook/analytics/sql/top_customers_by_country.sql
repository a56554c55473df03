-- The ten customers with the highest approved amounts in each country.
-- uses: customers_conformed
SELECT
    claim_country,
    row_number() OVER (
        PARTITION BY claim_country ORDER BY round(approved_amount, 2) DESC, customer_id
    ) AS position,
    customer_id,
    name AS customer_name,
    tier,
    claim_rows,
    approved_amount
FROM (
    SELECT
        country AS claim_country,
        customer_id,
        count(*) AS claim_rows,
        sum(claim_amount) AS approved_amount
    FROM claims
    WHERE status = 'APPROVED' AND customer_id IS NOT NULL AND claim_amount IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN customers_conformed USING (customer_id)
QUALIFY position <= 10
