-- The live and the draft product versions, with their bounds read as dates.
SELECT * REPLACE (
    CASE
        WHEN regexp_full_match(effective_date, '\s*\d{4}\s*')
            THEN TRY_CAST(regexp_extract(effective_date, '\d+') || '-01-01' AS DATE)
        WHEN regexp_full_match(effective_date, '\s*\d{4}-\d\d?\s*')
            THEN TRY_CAST(regexp_extract(effective_date, '[\d-]+') || '-01' AS DATE)
        WHEN regexp_full_match(effective_date, '(?s)\s*\d{4}-\d\d?-\d\d?([ T].*|\s*)')
            THEN TRY_CAST(regexp_extract(effective_date, '[\d-]+') AS DATE)
    END AS effective_date,
    CASE
        WHEN regexp_full_match(end_date, '\s*\d{4}\s*')
            THEN TRY_CAST(regexp_extract(end_date, '\d+') || '-01-01' AS DATE)
        WHEN regexp_full_match(end_date, '\s*\d{4}-\d\d?\s*')
            THEN TRY_CAST(regexp_extract(end_date, '[\d-]+') || '-01' AS DATE)
        WHEN regexp_full_match(end_date, '(?s)\s*\d{4}-\d\d?-\d\d?([ T].*|\s*)')
            THEN TRY_CAST(regexp_extract(end_date, '[\d-]+') AS DATE)
    END AS end_date
)
FROM (
    SELECT 'products' AS source, * FROM products
    UNION ALL
    SELECT 'product_drafts', * FROM product_drafts
)
