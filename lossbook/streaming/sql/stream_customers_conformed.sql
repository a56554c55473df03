-- The conformed customers with their number of raw records.
-- uses: customers_conformed
SELECT *
FROM customers_conformed
JOIN (SELECT customer_id, count(*) AS record_count FROM customers GROUP BY ALL) USING (customer_id)
