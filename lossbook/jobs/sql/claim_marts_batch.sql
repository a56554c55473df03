-- Control totals of the ten marts, or nulls if the gate refuses the fact.
-- uses: fact_gate, kpi_summary, product_summary, risk_summary, customer_tier_summary
-- uses: country_summary, status_summary, monthly_summary, customer_summary
-- uses: health_life_portfolio, property_casualty_portfolio
WITH totals (mart, row_count, claim_count, total_claim_amount) AS (
    SELECT 'kpi_summary', count(*), sum(total_claims), sum(total_claim_amount)
    FROM kpi_summary
    UNION ALL
    SELECT 'product_summary', count(*), sum(claim_count), sum(total_claim_amount)
    FROM product_summary
    UNION ALL
    SELECT 'risk_summary', count(*), sum(claim_count), sum(total_claim_amount)
    FROM risk_summary
    UNION ALL
    SELECT 'customer_tier_summary', count(*), sum(claim_count), sum(total_claim_amount)
    FROM customer_tier_summary
    UNION ALL
    SELECT 'country_summary', count(*), sum(claim_count), sum(total_claim_amount)
    FROM country_summary
    UNION ALL
    SELECT 'status_summary', count(*), sum(claim_count), sum(total_claim_amount)
    FROM status_summary
    UNION ALL
    SELECT 'monthly_summary', count(*), sum(claim_count), sum(total_claim_amount)
    FROM monthly_summary
    UNION ALL
    SELECT 'customer_summary', count(*), sum(claim_count), sum(total_claim_amount)
    FROM customer_summary
    UNION ALL
    SELECT 'health_life_portfolio', count(*), sum(claim_count), sum(total_claim_amount)
    FROM health_life_portfolio
    UNION ALL
    SELECT 'property_casualty_portfolio', count(*), sum(claim_count), sum(total_claim_amount)
    FROM property_casualty_portfolio
)
SELECT
    mart,
    written,
    CASE WHEN written THEN row_count END AS row_count,
    CASE WHEN written THEN coalesce(claim_count, 0)::BIGINT END AS claim_count,
    CASE WHEN written THEN total_claim_amount END AS total_claim_amount
FROM (SELECT *, (SELECT passed FROM fact_gate) AS written FROM totals)
