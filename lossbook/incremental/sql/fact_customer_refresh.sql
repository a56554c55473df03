-- The fact with the customers that survive the feed, and what the feed did to each row.
-- uses: fact_claims, customers_conformed_upsert
SELECT
    f.* REPLACE (
        k.name AS customer_name,
        k.country AS customer_country,
        k.registration_date AS registration_date,
        k.tier AS tier,
        k.lifetime_value AS lifetime_value,
        CASE WHEN k.customer_id IS NULL THEN 'UNMATCHED' ELSE 'MATCHED' END AS customer_match_status
    ),
    CASE k.change WHEN 'INSERTED' THEN 'NEWLY_MATCHED' ELSE coalesce(k.change, 'UNCHANGED') END
        AS change
FROM fact_claims f
LEFT JOIN customers_conformed_upsert k ON k.customer_id = f.customer_id
