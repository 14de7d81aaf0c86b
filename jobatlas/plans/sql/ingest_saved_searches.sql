-- The capped and scored results of every saved search.
SELECT search_id, item_pos, snapshot_name, listing_id, jobId, jobTitle, publishedAt,
       keywordMatchScorePercentage, matchedKeywords, unmatchedKeywords
FROM ($archived_items)
