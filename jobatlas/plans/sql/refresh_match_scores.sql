-- The warehouse after loading each posting's latest hit, scored against the revised profile.
WITH rescored AS (
    SELECT hit.* EXCLUDE (keywordMatchScorePercentage, matchedKeywords, unmatchedKeywords), $match_fields
    FROM ($latest_hits) hit LEFT JOIN ($skills) ON profile = 'revised' GROUP BY ALL
), batch AS (
    SELECT $stored_columns, $reload_stamp AS loaded_at_utc FROM (SELECT $processed_columns FROM rescored)
)
$upserted
