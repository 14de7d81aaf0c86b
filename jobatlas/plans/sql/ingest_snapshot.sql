-- The 150 newest results of the default search, scored against the default profile.
WITH results AS (
    SELECT *, $published AS published FROM ($scored_listings)
    WHERE lower($city) = 'warsaw' AND published BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
      AND (contains(lower(jobTitle), 'data engineer') OR contains(lower(jobDescription), 'data engineer'))
    QUALIFY row_number() OVER (PARTITION BY jobId ORDER BY listing_id) = 1
), kept AS (
    SELECT *, (row_number() OVER (ORDER BY published DESC, jobId NULLS LAST) - 1)::INTEGER AS item_pos
    FROM results QUALIFY item_pos < 150
)
SELECT 'warsaw_data_engineer_20240131_000000' AS snapshot_name, count(*) OVER () AS item_count, item_pos,
       jobId, jobTitle, companyName, location, experienceLevel, contractType, workType, sector, publishedAt,
       keywordMatchScorePercentage, matchedKeywords, unmatchedKeywords, jobUrl, jobDescription
FROM kept
