-- The postings of each search's newest run.
WITH newest AS (
    SELECT * FROM snapshot_runs
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY ingested_at_utc DESC, snapshot_id DESC) = 1
)
SELECT snapshot_id, jobId, query.keyword, query.location, query.publishedAt_window AS published_window,
       newest.ingested_at_utc, hit_id, jobTitle, companyName
FROM newest JOIN ($snapshot_postings) USING (snapshot_id) WHERE jobId IS NOT NULL
