-- The best record of every customer id.
SELECT *
FROM customers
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
