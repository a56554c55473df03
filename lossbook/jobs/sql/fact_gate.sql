-- Whether the fact holds every claim exactly once.
-- uses: fact_claims
SELECT
    (SELECT count(*) FROM fact_claims) = (SELECT count(*) FROM claims)
    AND NOT EXISTS (SELECT 1 FROM fact_claims GROUP BY claim_id HAVING count(*) > 1) AS passed
