-- Each month of the fact around two refreshes: with the feed's first half year, then the rest.
-- uses: products_prepared
WITH winners AS (
    SELECT CASE WHEN updated_at < '2025-07-01' THEN 1 ELSE 2 END AS refresh, *
    FROM claim_updates
    WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY refresh, claim_id ORDER BY updated_at DESC, update_id DESC) = 1
),
-- Every row that is ever stored, with the refreshes that write it and replace it.
spans AS (
    SELECT
        *,
        coalesce(
            (SELECT min(refresh) FROM winners w WHERE w.claim_id = c.claim_id AND refresh > written),
            3
        ) AS replaced
    FROM (
        SELECT 0 AS written, claim_id, claim_date, claim_type, claim_amount FROM claims
        UNION ALL
        SELECT refresh, claim_id, claim_date, claim_type, claim_amount FROM winners
    ) c
)
SELECT
    refresh,
    strftime(claim_date, '%Y-%m') AS claim_month,
    count(*) FILTER (written < refresh) AS rows_before,
    count(*) FILTER (replaced > refresh) AS rows_after,
    sum(claim_amount) FILTER (written < refresh) AS amount_before,
    sum(claim_amount) FILTER (replaced > refresh) AS amount_after,
    bool_or(refresh IN (written, replaced)) AS rewritten
FROM spans
JOIN (VALUES (1), (2)) AS refreshes (refresh) ON refresh BETWEEN written AND replaced
LEFT JOIN products_prepared ON product_code = claim_type
    AND claim_date::DATE BETWEEN effective_date AND coalesce(end_date, 'infinity')
GROUP BY refresh, claim_month
