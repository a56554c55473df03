-- Booked claim cost per month and type, from comparing whole opening and closing states.
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(updated_at)), max(updated_at), INTERVAL 1 MONTH)) AS month
    FROM claim_updates
),
moments AS (
    SELECT month, -1 AS side, month AS moment FROM months
    UNION ALL
    SELECT month, 1, month + INTERVAL 1 MONTH FROM months
),
winners AS (
    SELECT month, side, claim_id, claim_type, claim_amount, status
    FROM moments JOIN claim_updates ON updated_at < moment AND claim_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY month, side, claim_id ORDER BY updated_at DESC, update_id DESC) = 1
),
states AS (
    SELECT *, coalesce(status IN ('APPROVED', 'PENDING'), false) AS booked
    FROM (
        FROM winners
        UNION ALL
        FROM (SELECT month, side, claim_id, claim_type, claim_amount, status FROM moments, claims)
        ANTI JOIN winners USING (month, side, claim_id)
    )
),
entries AS (
    SELECT *, side * claim_amount AS change,
        CASE
            WHEN claim_id IS NULL THEN NULL
            WHEN NOT bool_or(side = -1) OVER claim THEN 'new'
            WHEN NOT bool_or(side = 1 AND booked) OVER claim THEN 'released'
            WHEN NOT bool_or(side = -1 AND booked) OVER claim THEN 'reinstated'
            ELSE 'revised'
        END AS movement
    FROM states
    WINDOW claim AS (PARTITION BY month, claim_id)
)
SELECT
    strftime(month, '%Y-%m') AS close_month,
    claim_type,
    round(coalesce(sum(claim_amount) FILTER (side = -1), 0), 2) AS opening_amount,
    round(coalesce(sum(change) FILTER (movement = 'new'), 0), 2) AS new_amount,
    round(coalesce(sum(change) FILTER (movement = 'released'), 0), 2) AS released_amount,
    round(coalesce(sum(change) FILTER (movement = 'reinstated'), 0), 2) AS reinstated_amount,
    round(coalesce(sum(change) FILTER (movement = 'revised'), 0), 2) AS revised_amount,
    round(coalesce(sum(claim_amount) FILTER (side = 1), 0), 2) AS closing_amount
FROM entries
WHERE booked
GROUP BY ALL
