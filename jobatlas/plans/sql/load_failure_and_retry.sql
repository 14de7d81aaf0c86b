-- The warehouse as it was, and after loading the same batch once and twice.
WITH batch AS (SELECT $stored_columns, NULL::VARCHAR AS loaded_at_utc FROM ($load_batch)), loaded AS ($upserted)
SELECT 1 AS attempt, false AS committed, 0::BIGINT AS rows_upserted, 0::BIGINT AS rows_rejected,
       count(*) AS total_rows, count(keywordMatchScorePercentage) AS scored_rows, max(loaded_at_utc) AS last_loaded
FROM warehouse_jobs
UNION ALL
SELECT attempt, true, (SELECT count(*) FROM batch), (SELECT count(*) - count(jobId) FROM processed_postings),
       (SELECT count(*) FROM loaded), (SELECT count(keywordMatchScorePercentage) FROM loaded),
       (SELECT max(coalesce(loaded_at_utc, stamp)) FROM loaded)
FROM (VALUES (2, $load_stamp), (3, $reload_stamp)) AS retries(attempt, stamp)
