-- The matches of each saved search that score at least 50.
SELECT search_id, listing_id, scored.jobId, scored.jobTitle, keywordMatchScorePercentage, matchedKeywords
FROM ($search_matches) JOIN ($scored_listings) scored USING (listing_id)
WHERE keywordMatchScorePercentage >= 50
