-- Every id with the lowest id that it can reach through shared names and registration dates.
-- uses: comparable_names
WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM comparable_names a
    JOIN comparable_names b USING (registration_date, spelling)
    WHERE a.customer_id <> b.customer_id
), reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM customers WHERE customer_id IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY customer_id)
