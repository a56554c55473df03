-- New claims by month of loss and months until they were first reported.
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(updated_at)), max(updated_at), INTERVAL 1 MONTH
    )) AS month
    FROM claim_updates
), first_reports AS (
    SELECT
        claim_type,
        claim_amount,
        date_trunc('month', claim_date) AS origin,
        date_trunc('month', updated_at) AS reported
    FROM claim_updates
    ANTI JOIN claims USING (claim_id)
    WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY updated_at, update_id) = 1
), kept AS (
    SELECT *
    FROM first_reports
    WHERE claim_type IS NOT NULL AND origin IN (FROM months) AND reported >= origin
), origins AS (
    SELECT claim_type, unnest((SELECT list(month) FROM months)) AS origin
    FROM (SELECT DISTINCT claim_type FROM kept)
), cells AS (
    SELECT
        o.claim_type,
        strftime(o.origin, '%Y-%m') AS origin_month,
        date_diff('month', o.origin, m.month)::INT AS lag_months,
        count(k.origin) AS reported_claims,
        coalesce(sum(k.claim_amount), 0) AS reported_amount
    FROM origins o
    JOIN months m ON m.month >= o.origin
    LEFT JOIN kept k ON k.claim_type = o.claim_type AND k.origin = o.origin AND k.reported = m.month
    GROUP BY ALL
)
SELECT
    *,
    (sum(reported_claims) OVER development)::BIGINT AS cumulative_claims,
    sum(reported_amount) OVER development AS cumulative_amount
FROM cells
WINDOW development AS (PARTITION BY claim_type, origin_month ORDER BY lag_months)
