-- Each pending claim with its first decision and the hours waited for it.
SELECT
    o.claim_id,
    o.opened_at,
    d.status AS decision,
    d.updated_at AS decided_at,
    date_diff('microsecond', o.opened_at, d.updated_at) / 3600e6 AS wait_hours
FROM (
    SELECT claim_id, min(updated_at) AS opened_at
    FROM claim_updates
    WHERE claim_id IS NOT NULL AND status = 'PENDING'
    GROUP BY claim_id
) o
LEFT JOIN (FROM claim_updates WHERE status IN ('APPROVED', 'REJECTED')) d
    ON d.claim_id = o.claim_id AND d.updated_at >= o.opened_at
QUALIFY row_number() OVER (PARTITION BY o.claim_id ORDER BY d.updated_at, d.update_id) = 1
