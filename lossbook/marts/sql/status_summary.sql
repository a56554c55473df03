-- Claims per status, with their share of all claims.
-- uses: fact_claims
SELECT
    status,
    count(claim_id) AS claim_count,
    sum(claim_amount) AS total_claim_amount,
    avg(claim_amount) AS average_claim_amount,
    coalesce(round(
        (claim_count / nullif(sum(claim_count) OVER (), 0) * 100)::VARCHAR::DECIMAL(38, 20), 2
    ), 0)::DOUBLE AS claim_percentage
FROM fact_claims
GROUP BY status
