-- Each city's junior postings against its others.
WITH lowest_other AS (
    SELECT city, min(mean) AS lowest FROM (
        SELECT city, avg(keywordMatchScorePercentage) AS mean FROM warehouse_jobs
        WHERE seniority IN ('mid', 'senior', 'unspecified') GROUP BY city, seniority
    ) GROUP BY city
)
SELECT city, count(*) AS postings, count(*) FILTER (seniority = 'junior') AS junior_postings,
       junior_postings / postings AS junior_share,
       avg(keywordMatchScorePercentage) FILTER (seniority = 'junior') AS junior_avg_score,
       avg(keywordMatchScorePercentage) FILTER (seniority IS DISTINCT FROM 'junior') AS other_avg_score,
       junior_avg_score < min(lowest) AS junior_lowest
FROM warehouse_jobs LEFT JOIN lowest_other USING (city) WHERE city <> '' GROUP BY city
