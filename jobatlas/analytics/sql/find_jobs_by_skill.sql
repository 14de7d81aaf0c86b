-- The stored postings that matched SQL.
SELECT jobId, jobTitleClean, companyName, city, seniority, keywordMatchScorePercentage,
       list_filter($matched_skills, lambda skill: skill <> 'SQL') AS other_skills, jobUrl
FROM warehouse_jobs WHERE list_contains($matched_skills, 'SQL')
