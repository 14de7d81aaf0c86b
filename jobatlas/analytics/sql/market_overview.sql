-- The cube of city, seniority and contract type.
SELECT grouping(city) = 1 AS all_cities, grouping(seniority) = 1 AS all_seniorities,
       grouping(contractType) = 1 AS all_contracts, city, seniority, contractType, count(*) AS postings,
       count(DISTINCT nullif(companyName, '')) AS companies, count(keywordMatchScorePercentage) AS scored,
       avg(keywordMatchScorePercentage) AS avg_match_score
FROM warehouse_jobs GROUP BY CUBE (city, seniority, contractType) HAVING count(*) > 0
