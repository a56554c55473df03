-- Every live and draft version in order, with the next start and its faults.
-- uses: dated_versions
WITH followed AS (
    SELECT
        *,
        lead(effective_date) OVER (
            PARTITION BY source, product_code
            ORDER BY effective_date NULLS FIRST, version NULLS FIRST, end_date NULLS FIRST
        ) AS next_effective_date
    FROM dated_versions
)
SELECT
    source,
    row_number() OVER (
        PARTITION BY source
        ORDER BY
            product_code NULLS FIRST, version NULLS FIRST, effective_date NULLS FIRST,
            end_date NULLS FIRST, next_effective_date NULLS FIRST
    ) AS position,
    product_code,
    version,
    effective_date,
    end_date,
    next_effective_date,
    (effective_date IS NULL OR end_date < effective_date) IS TRUE AS invalid_range,
    (end_date >= next_effective_date) IS TRUE AS overlaps_next,
    end_date IS NULL AND next_effective_date IS NOT NULL AS open_ended_overlap
FROM followed
