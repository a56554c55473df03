-- The live product versions, with their bounds read as dates.
-- uses: dated_versions
SELECT * EXCLUDE (source)
FROM dated_versions
WHERE source = 'products'
