-- Each month of the fact before and after the feed, and whether the feed touches it.
-- uses: fact_claims, current_fact_rows
SELECT
    strftime(claim_date, '%Y-%m') AS claim_month,
    count(*) FILTER (side = 'before') AS rows_before,
    count(*) FILTER (side = 'after') AS rows_after,
    sum(claim_amount) FILTER (side = 'before') AS amount_before,
    sum(claim_amount) FILTER (side = 'after') AS amount_after,
    bool_or(side = 'touched') AS rewritten
FROM (
    SELECT 'before' AS side, claim_date, claim_amount FROM fact_claims
    UNION ALL
    SELECT 'after', claim_date, claim_amount FROM current_fact_rows
    UNION ALL
    SELECT 'touched', claim_date, NULL FROM latest_claim_messages
    UNION ALL
    SELECT 'touched', claim_date, NULL FROM claims SEMI JOIN latest_claim_messages USING (claim_id)
)
GROUP BY claim_month
