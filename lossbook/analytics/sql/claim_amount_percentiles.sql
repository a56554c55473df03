-- Exact percentiles and the tail mean of the amounts per product and risk category.
-- uses: fact_claims
WITH sorted AS (
    SELECT
        product_code,
        risk_category,
        count(*) AS amount_count,
        list_sort(list(claim_amount)) AS amounts
    FROM fact_claims
    WHERE claim_amount IS NOT NULL
    GROUP BY ALL
), picked AS (
    SELECT
        *,
        amounts[ceil(amount_count * 50 / 100)::BIGINT] AS p50,
        amounts[ceil(amount_count * 90 / 100)::BIGINT] AS p90,
        amounts[ceil(amount_count * 99 / 100)::BIGINT] AS p99,
        amounts[-1] AS max_amount
    FROM sorted
)
SELECT * EXCLUDE (amounts), list_avg([amount FOR amount IN amounts IF amount >= p99]) AS tail_mean
FROM picked
