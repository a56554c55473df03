-- The current claims by their customer's tier on the day of the loss and their tier now.
-- uses: claims_upsert, customer_tier_history
SELECT
    coalesce(held.tier, 'UNKNOWN') AS tier_at_claim,
    coalesce(present.tier, 'UNKNOWN') AS current_tier,
    count(*) AS claim_rows,
    sum(claim_amount) AS total_claim_amount,
    count(*) FILTER (status = 'APPROVED') AS approved_claims
FROM claims_upsert c
LEFT JOIN customer_tier_history held
    ON held.customer_id = c.customer_id
    AND c.claim_date::DATE >= coalesce(held.effective_date, '-infinity')
    AND c.claim_date::DATE <= coalesce(held.end_date, 'infinity')
LEFT JOIN (FROM customer_tier_history WHERE is_current) present
    ON present.customer_id = c.customer_id
GROUP BY ALL
