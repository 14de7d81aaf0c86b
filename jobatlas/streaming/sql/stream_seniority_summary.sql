-- The summary over each posting's latest hit.
SELECT seniority, count(*) AS postings, $rounded_mean_score AS avg_match_score
FROM (SELECT $seniority AS seniority, $whole_score AS keywordMatchScorePercentage FROM ($latest_hits))
GROUP BY seniority
