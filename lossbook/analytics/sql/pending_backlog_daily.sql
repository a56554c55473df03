-- Pending claims at the end of each day, from the period in which each state of a claim held.
WITH messages AS (
    SELECT DISTINCT * FROM claim_updates WHERE claim_id IS NOT NULL
), states AS (
    SELECT
        status,
        claim_amount,
        updated_at::DATE AS since,
        lead(updated_at::DATE) OVER (PARTITION BY claim_id ORDER BY updated_at, update_id) AS until
    FROM messages
    UNION ALL
    SELECT
        status,
        claim_amount,
        '-infinity'::DATE,
        (SELECT min(updated_at)::DATE FROM messages m WHERE m.claim_id = c.claim_id)
    FROM claims c
), calendar AS (
    SELECT
        unnest(generate_series(min(updated_at)::DATE, max(updated_at)::DATE, INTERVAL 1 DAY))::DATE
            AS day
    FROM claim_updates
)
SELECT day, count(status) AS pending_claims, coalesce(sum(claim_amount), 0) AS pending_amount
FROM calendar
LEFT JOIN (FROM states WHERE status = 'PENDING')
    ON since <= day AND day < coalesce(until, 'infinity')
GROUP BY day
