-- Repeated ids and faulty values in the claims extract and the claim feed.
SELECT
    'claims' AS source,
    count(*) AS row_count,
    (SELECT count(*) FROM (SELECT 1 FROM claims GROUP BY claim_id HAVING count(*) > 1))
        AS duplicate_claim_ids,
    count(*) FILTER (claim_amount < 0) AS negative_claim_amounts,
    count(*) FILTER (status NOT IN ('APPROVED', 'REJECTED', 'PENDING')) AS invalid_status,
    count(*) FILTER (claim_type NOT IN ('AUTO', 'HEALTH', 'HOME', 'LIFE')) AS invalid_claim_type
FROM claims
UNION ALL
SELECT
    'claim_updates' AS source,
    count(*) AS row_count,
    (SELECT count(*) FROM (SELECT 1 FROM claim_updates GROUP BY claim_id HAVING count(*) > 1))
        AS duplicate_claim_ids,
    count(*) FILTER (claim_amount < 0) AS negative_claim_amounts,
    count(*) FILTER (status NOT IN ('APPROVED', 'REJECTED', 'PENDING')) AS invalid_status,
    count(*) FILTER (claim_type NOT IN ('AUTO', 'HEALTH', 'HOME', 'LIFE')) AS invalid_claim_type
FROM claim_updates
