-- Claims and estimates by their version under the live products and under the drafts.
-- uses: version_matches
WITH chosen AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY source, claim_row) AS matches,
        CASE WHEN claim_id IS NOT NULL THEN avg_premium END AS premium
    FROM version_matches
    QUALIFY row_number() OVER (
        PARTITION BY source, claim_row
        ORDER BY
            version DESC NULLS LAST, avg_premium DESC NULLS LAST, commission_rate DESC NULLS LAST
    ) = 1
)
SELECT
    o.claim_type,
    o.version AS old_version,
    n.version AS new_version,
    count(*) AS claim_rows,
    count(*) FILTER (n.matches > 1) AS ambiguous_rows,
    coalesce(sum(o.premium), 0)::BIGINT AS old_premium,
    coalesce(sum(n.premium), 0)::BIGINT AS new_premium,
    coalesce(sum(o.premium * o.commission_rate / 100), 0) AS old_commission,
    coalesce(sum(n.premium * n.commission_rate / 100), 0) AS new_commission
FROM chosen o
JOIN chosen n USING (claim_row)
WHERE o.source = 'products' AND n.source = 'product_drafts'
GROUP BY ALL
