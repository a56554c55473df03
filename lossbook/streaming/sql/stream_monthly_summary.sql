-- Once all claims have arrived, the stored mart is the batch mart.
-- uses: monthly_summary
SELECT * FROM monthly_summary
