-- The Kaplan-Meier share of pending claims that is still undecided after each number of days.
-- uses: stream_decision_latency
WITH waits AS (
    SELECT
        claim_type,
        decided_at IS NOT NULL AS is_decided,
        (coalesce(decided_at, (SELECT max(updated_at) FROM claim_updates))::DATE - opened_at::DATE)
            ::INT AS days_waited
    FROM stream_decision_latency
    JOIN claim_updates USING (claim_id)
    WHERE status = 'PENDING'
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY updated_at, update_id) = 1
), days AS (
    SELECT
        claim_type,
        days_waited,
        count(*) FILTER (is_decided) AS decided_claims,
        count(*) FILTER (NOT is_decided) AS open_claims,
        (sum(count(*)) OVER (PARTITION BY claim_type ORDER BY days_waited DESC))::BIGINT
            AS waiting_claims
    FROM waits
    GROUP BY claim_type, days_waited
)
SELECT
    *,
    product(1 - decided_claims / waiting_claims) OVER (PARTITION BY claim_type ORDER BY days_waited)
        AS undecided_share
FROM days
