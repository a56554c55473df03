-- Once all claims have arrived, the appended rows are those of the batch fact.
-- uses: fact_claims
SELECT * FROM fact_claims
