-- The five most frequent values of each categorical source column.
-- uses: profile_value_counts
SELECT * FROM profile_value_counts WHERE position <= 5
