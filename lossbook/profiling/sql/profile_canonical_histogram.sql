-- Repeated ids by their number of canonically named records.
-- uses: duplicate_customer_records
SELECT canonical_records, count(*) AS customer_ids
FROM (
    SELECT sum(is_canonical_name::INT)::BIGINT AS canonical_records
    FROM duplicate_customer_records
    GROUP BY customer_id
)
GROUP BY canonical_records
