-- The log of loading the archive one day at a time.
WITH hits AS (
    SELECT jobId, ingested_at_utc::DATE AS day, min(day) OVER (PARTITION BY jobId) AS first_day FROM raw_postings
)
SELECT day, count(*) AS raw_rows, count(*) - count(jobId) AS rejected_rows, count(DISTINCT jobId) AS upserted,
       count(DISTINCT jobId) FILTER (day = first_day) AS inserted, upserted - inserted AS updated,
       (sum(inserted) OVER (ORDER BY day))::BIGINT AS total_rows
FROM hits GROUP BY day
