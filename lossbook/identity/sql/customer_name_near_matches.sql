-- Pairs of ids whose names are at most one edit apart, by trying every pair and every position.
-- The built-in edit distance counts bytes, not code points, and cannot be used.
-- uses: comparable_names
WITH personal AS (
    SELECT * FROM comparable_names WHERE NOT starts_with(spelling, 'customer_')
), pairs AS (
    SELECT a.customer_id AS one, b.customer_id AS other, a.spelling AS longer, b.spelling AS shorter
    FROM personal a
    JOIN personal b USING (country, registration_date)
    WHERE a.customer_id <> b.customer_id AND length(a.spelling) - length(b.spelling) IN (0, 1)
)
SELECT
    least(one, other) AS customer_id_a,
    greatest(one, other) AS customer_id_b,
    min((longer <> shorter)::INT) AS distance
FROM (SELECT *, unnest(generate_series(1, length(longer))) AS i FROM pairs)
WHERE longer[:i - 1] || longer[i + 1:] IN (shorter, shorter[:i - 1] || shorter[i + 1:])
GROUP BY ALL
