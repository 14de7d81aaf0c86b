-- Each posting's last fetch against its last load.
WITH fetched AS (
    SELECT jobId, max(ingested_at_utc) AS last_fetched FROM raw_postings WHERE jobId IS NOT NULL GROUP BY jobId
)
SELECT jobId, last_fetched,
       CASE WHEN regexp_matches(loaded_at_utc, $time_pattern)
            THEN make_timestamp(epoch_us(try_cast(loaded_at_utc AS TIMESTAMPTZ))) END AS last_loaded,
       CASE WHEN loaded_at_utc IS NULL THEN 'not_loaded' WHEN last_fetched IS NULL THEN 'not_archived'
            WHEN last_loaded IS NULL OR last_loaded < last_fetched THEN 'stale' ELSE 'current' END AS status
FROM fetched FULL JOIN warehouse_jobs USING (jobId)
