-- The processed postings with flattened lists, and empty text as null.
SELECT nullif(COLUMNS('^(jobId|jobTitleClean|companyName|city|seniority|contractType|workType|sector|publishedAt)$'), ''),
       keywordMatchScorePercentage,
       nullif(list_aggregate(matchedKeywords, 'string_agg', '|'), '') AS matchedKeywords,
       nullif(list_aggregate(unmatchedKeywords, 'string_agg', '|'), '') AS unmatchedKeywords,
       nullif(jobUrl, '') AS jobUrl
FROM processed_postings
