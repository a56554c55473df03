-- How often one status follows another in the messages of a claim, and after how many hours.
SELECT
    from_status,
    status AS to_status,
    count(*) AS transitions,
    avg(hours) AS average_hours,
    max(hours) AS longest_hours
FROM (
    SELECT
        status,
        lag(status) OVER history AS from_status,
        date_diff('microsecond', lag(updated_at) OVER history, updated_at) / 3600e6 AS hours
    FROM (SELECT DISTINCT * FROM claim_updates WHERE claim_id IS NOT NULL)
    WINDOW history AS (PARTITION BY claim_id ORDER BY updated_at, update_id)
)
WHERE hours IS NOT NULL
GROUP BY ALL
