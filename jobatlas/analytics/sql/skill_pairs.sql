-- Postings per pair of matched skills, with lift and Jaccard similarity.
WITH skills AS (
    SELECT *, count(*) OVER (PARTITION BY skill) AS postings
    FROM (SELECT jobId, unnest(list_distinct($matched_skills)) AS skill FROM warehouse_jobs)
)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS together, a.postings AS postings_a, b.postings AS postings_b,
       together * (SELECT count(*) FROM warehouse_jobs) / (a.postings * b.postings) AS lift,
       together / (a.postings + b.postings - together) AS jaccard
FROM skills a JOIN skills b ON a.jobId = b.jobId AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.postings, b.postings
