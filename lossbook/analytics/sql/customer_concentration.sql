-- All claimants ranked by claimed amount, with the running share of the total.
SELECT
    *,
    row_number() OVER ranking AS position,
    sum(claimed_amount) OVER ranking / sum(claimed_amount) OVER () AS cumulative_share,
    ceil(100 * position / count(*) OVER ())::INT AS percentile
FROM (
    SELECT customer_id, sum(claim_amount) AS claimed_amount
    FROM claims
    WHERE customer_id IS NOT NULL AND claim_amount > 0
    GROUP BY customer_id
)
WINDOW ranking AS (ORDER BY round(claimed_amount, 2) DESC, customer_id)
