-- Faults in the version history of the live products and of the drafts.
-- uses: product_history
WITH repeated AS (
    SELECT source FROM dated_versions GROUP BY source, product_code, version HAVING count(*) > 1
), wrongly_flagged AS (
    SELECT source FROM dated_versions GROUP BY source, product_code HAVING sum(is_current::INT) <> 1
)
SELECT
    s.source,
    count(h.position) AS row_count,
    (SELECT count(*) FROM repeated r WHERE r.source = s.source) AS duplicate_product_versions,
    count(*) FILTER (invalid_range) AS invalid_date_ranges,
    count(*) FILTER (overlaps_next) AS overlapping_product_versions,
    count(*) FILTER (open_ended_overlap) AS open_ended_overlaps,
    (SELECT count(*) FROM wrongly_flagged w WHERE w.source = s.source)
        AS products_with_invalid_current_version_count
FROM (VALUES ('products'), ('product_drafts')) s (source)
LEFT JOIN product_history h ON h.source = s.source
GROUP BY s.source
