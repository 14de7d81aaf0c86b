-- The provider's verdict on each skill against the text's.
WITH verdicts AS (
    SELECT skill_id, keyword, jobId, $names_skill AS in_text,
           coalesce(list_contains(matchedKeywords, keyword), false) AS provider,
           provider OR coalesce(list_contains(unmatchedKeywords, keyword), false) AS assessed
    FROM ($skills) LEFT JOIN ($latest_hits) ON true WHERE profile = 'default'
)
SELECT skill_id, keyword, count(jobId) FILTER (provider AND in_text) AS both_match,
       count(jobId) FILTER (provider AND NOT in_text) AS provider_only,
       count(jobId) FILTER (assessed AND NOT provider AND in_text) AS text_only,
       count(jobId) FILTER (assessed AND NOT provider AND NOT in_text) AS neither,
       count(jobId) FILTER (NOT assessed) AS not_assessed
FROM verdicts GROUP BY skill_id, keyword
