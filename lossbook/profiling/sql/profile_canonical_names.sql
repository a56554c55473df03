-- Customer records by whether their name is the canonical one.
SELECT name = 'Customer_' || customer_id AS is_canonical_name, count(*) AS row_count
FROM customers
GROUP BY ALL
