-- Missing values in every column of the three extracts.
SELECT 'claims' AS source, column_name, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM claims)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
UNION ALL
SELECT 'customers' AS source, column_name, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM customers)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
UNION ALL
SELECT 'products' AS source, column_name, row_count, row_count - filled AS null_count
FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM products)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
