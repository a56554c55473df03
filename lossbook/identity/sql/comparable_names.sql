-- The records with an id, a registration date and a telling name, in lower case and trimmed.
SELECT DISTINCT
    customer_id,
    country,
    registration_date,
    lower(regexp_replace(name, '^ +| +$', '', 'g')) AS spelling
FROM customers
WHERE customer_id IS NOT NULL AND registration_date IS NOT NULL AND length(spelling) >= 5
