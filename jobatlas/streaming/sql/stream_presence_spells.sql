-- Each posting's hits, cut wherever more than seven days pass.
WITH gaps AS (
    SELECT jobId, ingested_at_utc,
           ingested_at_utc > lag(ingested_at_utc) OVER (PARTITION BY jobId ORDER BY ingested_at_utc) + INTERVAL 7 DAY AS apart
    FROM raw_postings WHERE jobId IS NOT NULL
)
SELECT jobId, min(ingested_at_utc) AS first_seen, max(ingested_at_utc) AS last_seen, count(*) AS hits
FROM (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY jobId ORDER BY ingested_at_utc) AS spell FROM gaps)
GROUP BY jobId, spell
