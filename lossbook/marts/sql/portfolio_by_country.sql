-- Each portfolio mart rolled up to countries, numbered from the busiest.
-- uses: portfolio_rows
SELECT
    *,
    row_number() OVER (PARTITION BY portfolio ORDER BY claims DESC, country NULLS LAST) AS position
FROM (
    SELECT
        portfolio,
        claim_country AS country,
        sum(claim_count)::BIGINT AS claims,
        coalesce(sum(total_claim_amount), 0) AS claim_amount
    FROM portfolio_rows
    GROUP BY ALL
)
