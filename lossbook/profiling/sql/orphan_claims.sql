-- The claims that have no customer record.
SELECT *, CASE WHEN customer_id IS NULL THEN 'NULL_ID' ELSE 'DANGLING_ID' END AS reason
FROM claims
ANTI JOIN customers USING (customer_id)
