-- The first 20 rows of each portfolio mart in the order of its keys.
-- uses: portfolio_rows
SELECT
    portfolio,
    row_number() OVER (
        PARTITION BY portfolio
        ORDER BY
            customer_tier NULLS FIRST, claim_country NULLS FIRST, risk_category NULLS FIRST,
            product_code NULLS FIRST, product_name NULLS FIRST, product_version NULLS FIRST
    ) AS position,
    * EXCLUDE (portfolio)
FROM portfolio_rows
QUALIFY position <= 20
