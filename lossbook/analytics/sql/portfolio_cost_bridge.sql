-- Each portfolio's change in cost on the year before, split into volume, mix and severity.
-- uses: fact_claims
WITH costs AS (
    SELECT
        CASE WHEN product_code IN ('HEALTH', 'LIFE') THEN 'health_life' ELSE 'property_casualty' END
            AS portfolio,
        year(claim_date)::INTEGER AS claim_year,
        [product_code, claim_country, coalesce(tier, 'UNKNOWN')] AS cell,
        claim_amount
    FROM fact_claims
    WHERE claim_amount IS NOT NULL AND product_code IN ('HEALTH', 'LIFE', 'AUTO', 'HOME')
),
years AS (
    SELECT portfolio, claim_year + 1 AS claim_year, count(*) AS prior_rows,
           sum(claim_amount) AS prior_amount, avg(claim_amount) AS mean
    FROM costs GROUP BY ALL
),
cells AS (SELECT claim_year, cell, avg(claim_amount) AS base FROM costs GROUP BY ALL)
SELECT
    portfolio, c.claim_year, prior_rows, count(*) AS claim_rows, prior_amount,
    sum(claim_amount) AS total_claim_amount,
    (count(*) - prior_rows) * mean AS volume_effect,
    fsum(coalesce(base, mean) - mean) AS mix_effect,
    fsum(claim_amount - coalesce(base, mean)) AS severity_effect
FROM costs c
JOIN years USING (portfolio, claim_year)
LEFT JOIN cells b ON b.claim_year = c.claim_year - 1 AND b.cell IS NOT DISTINCT FROM c.cell
GROUP BY portfolio, c.claim_year, prior_rows, prior_amount, mean
