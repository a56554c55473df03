-- Customer tiers as dated versions.
-- uses: customers_conformed
WITH states AS (
    SELECT customer_id, NULL::DATE AS day, tier FROM customers_conformed
    UNION ALL
    SELECT customer_id, updated_at::DATE, tier
    FROM customer_updates
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, updated_at::DATE ORDER BY updated_at DESC, update_id DESC
    ) = 1
), openings AS (
    SELECT *
    FROM states
    WINDOW earlier AS (PARTITION BY customer_id ORDER BY day NULLS FIRST)
    QUALIFY row_number() OVER earlier = 1 OR tier IS DISTINCT FROM lag(tier) OVER earlier
)
SELECT
    customer_id,
    row_number() OVER timeline AS version,
    tier,
    day AS effective_date,
    lead(day) OVER timeline - 1 AS end_date,
    lead(day) OVER timeline IS NULL AS is_current
FROM openings
WINDOW timeline AS (PARTITION BY customer_id ORDER BY day NULLS FIRST)
