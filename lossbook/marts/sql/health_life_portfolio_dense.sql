-- The health and life mart plus an empty row for each tier that a cell lacks.
-- uses: health_life_portfolio
SELECT * FROM health_life_portfolio
UNION ALL
SELECT *, 0, NULL, NULL, 0, 0, 0, 0
FROM (
    SELECT
        unnest(['BRONZE', 'SILVER', 'GOLD', 'PLATINUM', 'UNKNOWN']),
        claim_country, product_code, product_name
    FROM health_life_portfolio
    EXCEPT
    SELECT customer_tier, claim_country, product_code, product_name FROM health_life_portfolio
)
