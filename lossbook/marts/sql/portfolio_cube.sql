-- Every subtotal over product, country, customer tier and year.
-- uses: fact_claims
SELECT
    grouping(product_code, claim_country, customer_tier, claim_year)::INT AS level,
    product_code,
    claim_country,
    customer_tier,
    claim_year,
    count(claim_id) AS claim_count,
    sum(claim_amount) AS total_claim_amount,
    avg(claim_amount) AS average_claim_amount,
    count(*) FILTER (status = 'APPROVED') AS approved_claims,
    count(DISTINCT customer_id) AS unique_customers
FROM (
    SELECT *, coalesce(tier, 'UNKNOWN') AS customer_tier, year(claim_date)::INT AS claim_year
    FROM fact_claims
)
GROUP BY CUBE (product_code, claim_country, customer_tier, claim_year)
HAVING count(*) > 0
