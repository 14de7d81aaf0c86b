-- What each search found, and what it alone found.
WITH found AS (
    SELECT query, snapshot_id, hit_id, jobId, count(DISTINCT query) OVER (PARTITION BY jobId) AS finders
    FROM snapshot_runs LEFT JOIN raw_postings USING (snapshot_id)
)
SELECT query.keyword, query.location, query.publishedAt_window AS published_window,
       count(DISTINCT snapshot_id) AS runs, count(hit_id) AS hits, count(DISTINCT jobId) AS postings,
       count(DISTINCT jobId) FILTER (finders = 1) AS exclusive_postings
FROM found GROUP BY ALL
