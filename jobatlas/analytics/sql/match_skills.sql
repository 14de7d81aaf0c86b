-- Each listing's match fields for the default profile.
SELECT listing_id, matchedKeywords, unmatchedKeywords, keywordMatchScorePercentage FROM ($scored_listings)
