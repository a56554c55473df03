-- Repeated ids, missing ids and invalid tiers in the customer extract and the customer feed.
SELECT
    'customers' AS source,
    count(*) AS row_count,
    (SELECT count(*) FROM (SELECT 1 FROM customers GROUP BY customer_id HAVING count(*) > 1))
        AS duplicate_customer_ids,
    count(*) FILTER (customer_id IS NULL) AS null_customer_ids,
    count(*) FILTER (tier NOT IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM')) AS invalid_tier
FROM customers
UNION ALL
SELECT
    'customer_updates' AS source,
    count(*) AS row_count,
    (SELECT count(*) FROM (SELECT 1 FROM customer_updates GROUP BY customer_id HAVING count(*) > 1))
        AS duplicate_customer_ids,
    count(*) FILTER (customer_id IS NULL) AS null_customer_ids,
    count(*) FILTER (tier NOT IN ('BRONZE', 'SILVER', 'GOLD', 'PLATINUM')) AS invalid_tier
FROM customer_updates
