-- The best record of each id in the extract and the feed together, compared with the stored one.
-- uses: customers_conformed
WITH survivors AS (
    SELECT *
    FROM (FROM customers UNION ALL SELECT * EXCLUDE (update_id, updated_at) FROM customer_updates)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY
            name = 'Customer_' || customer_id DESC NULLS LAST,
            registration_date DESC NULLS LAST,
            lifetime_value DESC NULLS LAST,
            name NULLS LAST,
            country NULLS LAST,
            tier NULLS LAST
    ) = 1
)
SELECT
    s.*,
    CASE
        WHEN k.customer_id IS NULL THEN 'INSERTED'
        WHEN s IS DISTINCT FROM k THEN 'UPDATED'
        ELSE 'UNCHANGED'
    END AS change
FROM survivors s
LEFT JOIN customers_conformed k ON k.customer_id = s.customer_id
