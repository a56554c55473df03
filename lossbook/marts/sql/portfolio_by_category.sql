-- Each portfolio mart rolled up to tiers or risk categories, numbered from the busiest.
-- uses: portfolio_rows
SELECT
    *,
    coalesce(round(
        (approved / nullif(claims, 0) * 100)::VARCHAR::DECIMAL(38, 20), 2
    ), 0)::DOUBLE AS approval_rate,
    row_number() OVER (PARTITION BY portfolio ORDER BY claims DESC, category NULLS LAST) AS position
FROM (
    SELECT
        portfolio,
        CASE portfolio WHEN 'health_life' THEN customer_tier ELSE risk_category END AS category,
        sum(claim_count)::BIGINT AS claims,
        sum(approved_claims)::BIGINT AS approved
    FROM portfolio_rows
    GROUP BY ALL
)
