-- The accounts with at least a thousandth of the claims. Their counts are exact.
SELECT customer_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM claims
WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY approx_rows * 1000 >= total_rows
