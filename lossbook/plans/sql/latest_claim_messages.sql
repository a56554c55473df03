-- The last message of the feed about each claim.
SELECT *
FROM claim_updates
WHERE claim_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC, update_id DESC) = 1
