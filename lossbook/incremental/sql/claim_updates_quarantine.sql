-- Each message of the claim feed with the rules that it breaks.
SELECT update_id, claim_id, count(*) AS deliveries, reasons IS NULL AS accepted, reasons
FROM (
    SELECT
        *,
        nullif(concat_ws(
            ',',
            CASE WHEN claim_id IS NULL THEN 'NULL_CLAIM_ID' END,
            CASE WHEN claim_amount < 0 THEN 'NEGATIVE_AMOUNT' END,
            CASE WHEN status NOT IN ('APPROVED', 'REJECTED', 'PENDING') THEN 'INVALID_STATUS' END,
            CASE
                WHEN claim_type NOT IN ('AUTO', 'HEALTH', 'HOME', 'LIFE') THEN 'INVALID_CLAIM_TYPE'
            END
        ), '') AS reasons
    FROM claim_updates
)
GROUP BY update_id, claim_id, reasons
