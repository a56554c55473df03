-- The cap that retains 95% of the losses of each type and year. Capping only the rows from some
-- position on retains too much at any cap, so the true cap is the highest of those solutions.
WITH candidates AS (
    SELECT
        claim_type,
        year(claim_date)::INT AS claim_year,
        claim_amount,
        (0.95 * sum(claim_amount) OVER losses - (sum(claim_amount) OVER upward - claim_amount))
            / (count(*) OVER losses - count(*) OVER upward + 1) AS cap
    FROM claims
    WHERE claim_amount > 0
    WINDOW
        losses AS (PARTITION BY claim_type, year(claim_date)),
        upward AS (
            PARTITION BY claim_type, year(claim_date) ORDER BY claim_amount ROWS UNBOUNDED PRECEDING
        )
)
SELECT
    claim_type,
    claim_year,
    count(*) AS claim_rows,
    sum(claim_amount) AS total_claim_amount,
    max(cap) AS cap
FROM candidates
GROUP BY ALL
