-- The best of the profiles that match each listing at all.
WITH listings AS (SELECT DISTINCT * FROM board_listings), fits AS (
    SELECT listing_id, profile, $match_fields FROM listings, ($skills) GROUP BY listing_id, profile
), best AS (
    SELECT *, count(*) OVER (PARTITION BY listing_id) AS profiles FROM fits WHERE len(matchedKeywords) > 0
    QUALIFY row_number() OVER (PARTITION BY listing_id
                               ORDER BY keywordMatchScorePercentage DESC, len(matchedKeywords) DESC, profile) = 1
)
SELECT listing_id, profile AS best_profile, coalesce(keywordMatchScorePercentage, 0)::INTEGER AS best_score,
       coalesce(matchedKeywords, []) AS matchedKeywords, coalesce(profiles, 0)::INTEGER AS profiles_matched
FROM listings LEFT JOIN best USING (listing_id)
