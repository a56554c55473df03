-- The distance between the mix of values in each feed and in its extract, per categorical column.
WITH cells AS (
    SELECT
        'claim_updates' AS source,
        update_id IS NOT NULL AS is_recent,
        unnest(['claim_type', 'status', 'country']) AS column_name,
        unnest([claim_type, status, country]) AS value
    FROM (FROM claims UNION ALL BY NAME FROM claim_updates)
    UNION ALL
    SELECT
        'customer_updates',
        update_id IS NOT NULL,
        unnest(['tier', 'country']),
        unnest([tier, country])
    FROM (FROM customers UNION ALL BY NAME FROM customer_updates)
), counts AS (
    SELECT
        source,
        column_name,
        count(*) FILTER (NOT is_recent) AS earlier,
        count(*) FILTER (is_recent) AS later,
        (sum(earlier) OVER (PARTITION BY source, column_name))::BIGINT AS baseline_rows,
        (sum(later) OVER (PARTITION BY source, column_name))::BIGINT AS recent_rows
    FROM cells
    GROUP BY source, column_name, value
)
SELECT
    source,
    column_name,
    baseline_rows,
    recent_rows,
    count(*) FILTER (earlier = 0) AS new_values,
    count(*) FILTER (later = 0) AS vanished_values,
    sum(abs(later / nullif(recent_rows, 0) - earlier / nullif(baseline_rows, 0))) / 2
        AS shifted_share
FROM counts
GROUP BY ALL
