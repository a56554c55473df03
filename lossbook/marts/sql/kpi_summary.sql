-- Volume, amounts and decision rates of all claims.
-- uses: fact_claims
SELECT
    count(claim_id) AS total_claims,
    sum(claim_amount) AS total_claim_amount,
    avg(claim_amount) AS average_claim_amount,
    count(*) FILTER (status = 'APPROVED') AS approved_claims,
    count(*) FILTER (status = 'REJECTED') AS rejected_claims,
    count(*) FILTER (status = 'PENDING') AS pending_claims,
    coalesce(round(
        (approved_claims / nullif(total_claims, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2
    ), 0)::DOUBLE AS approval_rate,
    coalesce(round(
        (rejected_claims / nullif(total_claims, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2
    ), 0)::DOUBLE AS rejection_rate,
    coalesce(round(
        (pending_claims / nullif(total_claims, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2
    ), 0)::DOUBLE AS pending_rate
FROM fact_claims
