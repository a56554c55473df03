-- A gap-free monthly series per claim type.
WITH dated AS (
    SELECT claim_type, date_trunc('month', claim_date) AS month, claim_amount
    FROM claims
    WHERE claim_date IS NOT NULL
), calendar AS (
    SELECT
        claim_type,
        unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM dated))
            AS month
    FROM (SELECT DISTINCT claim_type FROM dated)
), series AS (
    SELECT c.*, count(d.month) AS claim_rows, coalesce(sum(claim_amount), 0) AS total_claim_amount
    FROM calendar c
    LEFT JOIN dated d ON d.month = c.month AND d.claim_type IS NOT DISTINCT FROM c.claim_type
    GROUP BY ALL
)
SELECT
    claim_type,
    strftime(month, '%Y-%m') AS claim_month,
    claim_rows,
    total_claim_amount,
    lag(claim_rows, 12) OVER along AS prior_year_rows,
    (claim_rows - prior_year_rows) / nullif(prior_year_rows, 0) AS yoy_change,
    (sum(claim_rows) OVER (along ROWS 11 PRECEDING))::BIGINT AS rolling_12m_rows,
    sum(total_claim_amount) OVER (along ROWS 11 PRECEDING) AS rolling_12m_amount
FROM series
WINDOW along AS (PARTITION BY claim_type ORDER BY month)
