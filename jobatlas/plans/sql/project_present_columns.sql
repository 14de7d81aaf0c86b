-- The processed columns that each file has and lacks.
WITH present AS (
    SELECT file_name,
           ['jobId', 'jobTitleClean', 'city', 'seniority'] || flatten(list(json_keys(item))) AS names,
           ['jobId', 'jobTitleClean', 'companyName', 'city', 'seniority', 'contractType', 'workType', 'sector',
            'publishedAt', 'keywordMatchScorePercentage', 'matchedKeywords', 'unmatchedKeywords', 'jobUrl'] AS processed
    FROM ($file_elements) GROUP BY file_name
), sizes AS (
    SELECT file_name, count(DISTINCT [jobId]) AS postings FROM ($file_items) GROUP BY file_name
)
SELECT file_name, [name FOR name IN processed IF list_contains(names, name)] AS kept_columns,
       [name FOR name IN processed IF NOT list_contains(names, name)] AS skipped_columns,
       coalesce(postings, 0) AS postings
FROM present LEFT JOIN sizes USING (file_name)
