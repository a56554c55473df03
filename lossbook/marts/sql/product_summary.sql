-- Claims, decisions and estimates per product version.
-- uses: fact_claims
SELECT
    product_code,
    product_name,
    product_version,
    risk_category,
    count(claim_id) AS claim_count,
    sum(claim_amount) AS total_claim_amount,
    avg(claim_amount) AS average_claim_amount,
    count(*) FILTER (status = 'APPROVED') AS approved_claims,
    count(*) FILTER (status = 'REJECTED') AS rejected_claims,
    min(avg_premium) AS avg_premium,
    min(commission_rate) AS commission_rate,
    coalesce(round(
        (approved_claims / nullif(claim_count, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2
    ), 0)::DOUBLE AS approval_rate,
    claim_count * min(avg_premium) AS estimated_premium,
    estimated_premium * min(commission_rate) / 100 AS estimated_commission
FROM fact_claims
GROUP BY product_code, product_name, product_version, risk_category
