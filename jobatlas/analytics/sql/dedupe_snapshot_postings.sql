-- Each snapshot's first hit of a posting, with its copies.
SELECT snapshot_id, jobId, hit_id, jobTitle, companyName, location, experienceLevel, count(*) OVER posting AS copies,
       count(DISTINCT [jobTitle, companyName, location, experienceLevel]) OVER posting > 1 AS conflicting
FROM raw_postings WINDOW posting AS (PARTITION BY snapshot_id, jobId)
QUALIFY hit_id = min(hit_id) OVER posting
