-- Claims and decisions per country of the loss.
-- uses: fact_claims
SELECT
    claim_country,
    count(claim_id) AS claim_count,
    sum(claim_amount) AS total_claim_amount,
    avg(claim_amount) AS average_claim_amount,
    count(*) FILTER (status = 'APPROVED') AS approved_claims,
    count(*) FILTER (status = 'REJECTED') AS rejected_claims,
    coalesce(round(
        (approved_claims / nullif(claim_count, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2
    ), 0)::DOUBLE AS approval_rate
FROM fact_claims
GROUP BY claim_country
