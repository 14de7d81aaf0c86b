-- The least jobId that each posting can reach over shared roles and descriptions.
WITH RECURSIVE postings AS (
    SELECT jobId, $company_key AS company, lower($clean_title) AS title, lower($city) AS city, jobDescription
    FROM ($latest_hits)
), traits AS (
    SELECT jobId, [company, title, city] AS trait FROM postings WHERE company IS NOT NULL AND title <> ''
    UNION ALL
    SELECT jobId, [company, jobDescription] FROM postings WHERE company IS NOT NULL AND jobDescription <> ''
), links AS (
    SELECT DISTINCT one.jobId AS source, other.jobId AS target FROM traits one JOIN traits other USING (trait)
), reach(jobId, reached) AS (
    SELECT jobId, jobId FROM postings
    UNION
    SELECT target, reached FROM reach JOIN links ON source = jobId WHERE reached < target
)
SELECT jobId, min(reached) AS group_id, count(*) OVER (PARTITION BY min(reached)) AS group_size
FROM reach GROUP BY jobId
