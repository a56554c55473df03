-- Claim frequency by year of registration and years since.
-- uses: claims_enriched
WITH cohorts AS (
    SELECT year(registration_date)::INT AS cohort_year, count(*) AS cohort_customers
    FROM customers_conformed
    GROUP BY ALL
)
SELECT
    cohort_year,
    (year(claim_date) - cohort_year)::INT AS years_since,
    cohort_customers,
    count(*) AS claim_rows,
    count(DISTINCT customer_id) AS claimants,
    sum(claim_amount) AS total_claim_amount,
    count(*) / cohort_customers AS claims_per_customer
FROM claims_enriched
JOIN cohorts ON cohort_year = year(registration_date)
WHERE claim_date >= registration_date
GROUP BY cohort_year, years_since, cohort_customers
