-- The raw customers compared with the conformed ones.
-- uses: customers_conformed
SELECT *, raw_rows - raw_null_ids - clean_rows AS discarded_rows
FROM (
    SELECT
        count(*) AS raw_rows,
        count(*) FILTER (customer_id IS NULL) AS raw_null_ids,
        count(DISTINCT customer_id) AS valid_raw_ids,
        (SELECT count(*) FROM customers_conformed) AS clean_rows,
        (SELECT count(DISTINCT customer_id) FROM customers_conformed) AS clean_distinct_ids,
        (SELECT count(*) FROM customers_conformed WHERE customer_id IS NULL) AS clean_null_ids,
        (
            SELECT count(*)
            FROM (SELECT 1 FROM customers_conformed GROUP BY customer_id HAVING count(*) > 1)
        ) AS clean_duplicate_ids,
        (
            SELECT count(DISTINCT customer_id)
            FROM customers ANTI JOIN customers_conformed USING (customer_id)
        ) AS lost_ids
    FROM customers
)
