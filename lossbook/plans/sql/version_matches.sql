-- Every numbered claims row with the versions that it matches, among the live products and among
-- the drafts.
-- uses: dated_versions
SELECT c.*, p.product_code, p.version, p.avg_premium, p.commission_rate
FROM (
    SELECT *, unnest(['products', 'product_drafts']) AS source
    FROM (SELECT row_number() OVER () AS claim_row, * FROM claims)
) c
LEFT JOIN dated_versions p
    ON p.product_code = c.claim_type
    AND c.claim_date::DATE BETWEEN p.effective_date AND coalesce(p.end_date, 'infinity')
    AND p.source = c.source
