-- Claims that repeat another's customer, type and amount within seven days.
SELECT
    *,
    lag(claim_id) OVER alike AS previous_claim_id,
    lag(claim_date) OVER alike AS previous_claim_date
FROM (SELECT DISTINCT claim_id, customer_id, claim_type, claim_amount, claim_date FROM claims)
WHERE COLUMNS(*) IS NOT NULL AND claim_amount > 0
WINDOW alike AS (PARTITION BY customer_id, claim_type, claim_amount ORDER BY claim_date, claim_id)
QUALIFY previous_claim_id <> claim_id AND claim_date <= previous_claim_date + INTERVAL 168 HOURS
