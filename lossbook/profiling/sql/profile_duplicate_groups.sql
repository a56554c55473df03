-- Customer ids that repeat, with the span of their registration dates.
SELECT
    customer_id,
    count(*) AS record_count,
    min(registration_date) AS min_registration_date,
    max(registration_date) AS max_registration_date
FROM customers
GROUP BY customer_id
HAVING count(*) > 1
