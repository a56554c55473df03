-- Both portfolio marts as they read back from CSV, where empty text cannot be told from null.
-- uses: portfolio_rows
SELECT * REPLACE (
    nullif(customer_tier, '') AS customer_tier,
    nullif(claim_country, '') AS claim_country,
    nullif(risk_category, '') AS risk_category,
    nullif(product_code, '') AS product_code,
    nullif(product_name, '') AS product_name
)
FROM portfolio_rows
