-- Figures per portfolio and country over the latest state of each claim in the feed.
-- uses: latest_claim_messages, products_prepared
SELECT
    CASE WHEN product_code IN ('HEALTH', 'LIFE') THEN 'health_life' ELSE 'property_casualty' END
        AS portfolio,
    country AS claim_country,
    count(*) AS claim_count,
    coalesce(sum(claim_amount), 0) AS total_claim_amount,
    count(*) FILTER (status = 'APPROVED') AS approved_claims,
    count(*) FILTER (status = 'REJECTED') AS rejected_claims,
    count(*) FILTER (status = 'PENDING') AS pending_claims
FROM latest_claim_messages c
JOIN products_prepared p
    ON p.product_code = c.claim_type
    AND c.claim_date::DATE BETWEEN p.effective_date AND coalesce(p.end_date, 'infinity')
WHERE product_code IN ('HEALTH', 'LIFE', 'AUTO', 'HOME')
GROUP BY ALL
