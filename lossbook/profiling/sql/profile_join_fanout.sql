-- Claim ids by their number of fact rows, under the live products and under the drafts.
-- uses: version_matches
SELECT source, match_rows, count(*) AS claims, match_rows > 1 AS multiplied
FROM (SELECT source, count(*) AS match_rows FROM version_matches GROUP BY source, claim_id)
GROUP BY source, match_rows
