-- The claims after the latest message about each has replaced its rows.
-- uses: latest_claim_messages
SELECT
    claim_id, customer_id, claim_date, claim_type, claim_amount, status, country, updated_at,
    CASE WHEN claim_id IN (SELECT claim_id FROM claims) THEN 'UPDATED' ELSE 'INSERTED' END AS change
FROM latest_claim_messages
UNION ALL
SELECT *, NULL, 'UNCHANGED'
FROM claims
ANTI JOIN latest_claim_messages USING (claim_id)
