-- The chain-ladder projection of each origin month.
-- uses: claim_reporting_triangle
WITH factors AS (
    SELECT
        a.claim_type,
        a.lag_months,
        coalesce(sum(b.cumulative_claims) / nullif(sum(a.cumulative_claims), 0), 1) AS factor
    FROM claim_reporting_triangle a
    JOIN claim_reporting_triangle b USING (claim_type, origin_month)
    WHERE b.lag_months = a.lag_months + 1
    GROUP BY ALL
), latest AS (
    SELECT
        claim_type,
        origin_month,
        max(lag_months) AS latest_lag,
        arg_max(cumulative_claims, lag_months) AS reported_claims
    FROM claim_reporting_triangle
    GROUP BY ALL
), developed AS (
    SELECT l.*, coalesce(product(f.factor), 1) AS development_factor
    FROM latest l
    LEFT JOIN factors f ON f.claim_type = l.claim_type AND f.lag_months >= l.latest_lag
    GROUP BY ALL
)
SELECT
    *,
    reported_claims * development_factor AS ultimate_claims,
    ultimate_claims - reported_claims AS unreported_claims
FROM developed
