-- Daily counts of deliveries, messages, broken rules and unknown customers in the claim feed.
SELECT
    updated_at::DATE AS day,
    count(*) AS deliveries,
    count(DISTINCT update_id) AS messages,
    count(DISTINCT update_id) FILTER (claim_id IS NULL) AS null_claim_ids,
    count(DISTINCT update_id) FILTER (claim_amount < 0) AS negative_claim_amounts,
    count(DISTINCT update_id) FILTER (status NOT IN ('APPROVED', 'REJECTED', 'PENDING'))
        AS invalid_status,
    count(DISTINCT update_id) FILTER (claim_type NOT IN ('AUTO', 'HEALTH', 'HOME', 'LIFE'))
        AS invalid_claim_type,
    count(DISTINCT update_id) FILTER (k.customer_id IS NULL) AS unmatched_customers
FROM claim_updates u
LEFT JOIN (SELECT DISTINCT customer_id FROM customers) k ON k.customer_id = u.customer_id
GROUP BY day
