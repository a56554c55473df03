-- Every member of the three dimensions with its claims; nothing if the fact fails the gate.
-- uses: fact_claims, customers_conformed, products_prepared
WITH customer AS (
    SELECT row_number() OVER (ORDER BY customer_id) AS member_key, customer_id
    FROM customers_conformed
),
product AS (
    SELECT row_number() OVER (
        ORDER BY product_code NULLS FIRST, product_name NULLS FIRST, avg_premium NULLS FIRST,
            commission_rate NULLS FIRST, risk_category NULLS FIRST, effective_date NULLS FIRST,
            end_date NULLS FIRST, version NULLS FIRST, is_current NULLS FIRST) AS member_key, *
    FROM (SELECT DISTINCT * FROM products_prepared)
),
calendar AS (
    SELECT row_number() OVER (ORDER BY day) AS member_key, day::DATE AS day
    FROM (
        SELECT unnest(generate_series(min(claim_date), max(claim_date), INTERVAL 1 DAY)) AS day
        FROM fact_claims
    )
),
members AS (
    SELECT 'customer' AS dimension, * FROM customer
    UNION ALL BY NAME
    SELECT 'product' AS dimension, member_key, product_code, version AS product_version FROM product
    UNION ALL BY NAME
    SELECT 'calendar' AS dimension, * FROM calendar
    UNION ALL BY NAME
    SELECT unnest(['customer', 'product', 'calendar']) AS dimension, 0 AS member_key
),
uses AS (
    SELECT
        unnest(['customer', 'product', 'calendar']) AS dimension,
        unnest([coalesce(k.member_key, 0), coalesce(p.member_key, 0), coalesce(d.member_key, 0)])
            AS member_key,
        1 AS one,
        claim_amount
    FROM claims c
    LEFT JOIN customer k ON k.customer_id = c.customer_id
    LEFT JOIN calendar d ON d.day = c.claim_date::DATE
    LEFT JOIN product p ON p.product_code = c.claim_type
        AND c.claim_date::DATE BETWEEN p.effective_date AND coalesce(p.end_date, 'infinity')
)
SELECT
    dimension, member_key, member_key = 0 AS is_unknown, customer_id, product_code, product_version,
    day, count(one) AS claim_rows, sum(claim_amount) AS total_claim_amount
FROM members
LEFT JOIN uses USING (dimension, member_key)
WHERE NOT EXISTS (SELECT 1 FROM fact_claims GROUP BY claim_id HAVING count(*) > 1)
GROUP BY ALL
