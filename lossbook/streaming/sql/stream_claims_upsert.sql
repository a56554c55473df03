-- Each claim's latest message and the time of its first.
-- uses: latest_claim_messages
SELECT
    claim_id, customer_id, claim_date, claim_type, claim_amount, status, country,
    update_id, updated_at, first_updated_at
FROM latest_claim_messages
JOIN (SELECT claim_id, min(updated_at) AS first_updated_at FROM claim_updates GROUP BY ALL)
    USING (claim_id)
