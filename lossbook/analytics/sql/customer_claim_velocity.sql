-- Each customer's claims over the 90 days up to every day on which they claim.
SELECT
    customer_id,
    claim_day,
    day_claims,
    (sum(day_claims) OVER (timeline RANGE INTERVAL 89 DAYS PRECEDING))::BIGINT AS claims_90d,
    sum(amount) OVER (timeline RANGE INTERVAL 89 DAYS PRECEDING) AS amount_90d,
    (claim_day - lag(claim_day) OVER timeline)::INT AS days_since_previous
FROM (
    SELECT
        customer_id,
        claim_date::DATE AS claim_day,
        count(*) AS day_claims,
        sum(greatest(claim_amount, 0)) AS amount
    FROM claims
    WHERE customer_id IS NOT NULL AND claim_date IS NOT NULL
    GROUP BY ALL
)
WINDOW timeline AS (PARTITION BY customer_id ORDER BY claim_day)
