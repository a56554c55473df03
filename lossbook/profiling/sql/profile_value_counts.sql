-- Every value of the categorical source columns, ranked by frequency.
SELECT
    source,
    column_name,
    value,
    count(*) AS row_count,
    row_number() OVER (PARTITION BY source, column_name ORDER BY count(*) DESC, value NULLS LAST)
        AS position
FROM (
    SELECT 'claims' AS source, 'claim_type' AS column_name, claim_type AS value FROM claims
    UNION ALL SELECT 'claims', 'status', status FROM claims
    UNION ALL SELECT 'claims', 'country', country FROM claims
    UNION ALL SELECT 'customers', 'tier', tier FROM customers
    UNION ALL SELECT 'customers', 'country', country FROM customers
)
GROUP BY source, column_name, value
