-- The ten best scores of each city and seniority.
SELECT city, seniority,
       (row_number() OVER (PARTITION BY city, seniority
                           ORDER BY keywordMatchScorePercentage DESC, published DESC NULLS LAST, jobId))::INTEGER AS position,
       jobId, jobTitleClean, companyName, keywordMatchScorePercentage, published, jobUrl
FROM (SELECT *, $published AS published FROM warehouse_jobs)
WHERE keywordMatchScorePercentage IS NOT NULL AND city <> ''
QUALIFY position <= 10
