-- Every record whose id repeats.
SELECT
    *,
    count(*) OVER (PARTITION BY customer_id) AS record_count,
    name = 'Customer_' || customer_id AS is_canonical_name
FROM customers
WHERE customer_id IS NOT NULL
QUALIFY record_count > 1
