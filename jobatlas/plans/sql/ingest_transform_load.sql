-- The warehouse's summary after loading the results of all saved searches.
WITH processed AS (
    SELECT $processed_columns FROM ($archived_items) WHERE jobId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY jobId ORDER BY as_of DESC, search_id DESC) = 1
), batch AS (
    SELECT $stored_columns, $load_stamp AS loaded_at_utc FROM processed
)
SELECT seniority, count(*) AS postings, $rounded_mean_score AS avg_match_score, max(loaded_at_utc) AS last_loaded
FROM ($upserted) GROUP BY seniority
