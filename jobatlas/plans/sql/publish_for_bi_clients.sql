-- What each output holds after loading the oldest file, the newest, and nothing.
WITH usable AS (
    SELECT list(file_name ORDER BY ingested_at, file_name) AS names
    FROM ($parsed_files) WHERE status = 'ok' AND ingested_at IS NOT NULL HAVING count(*) > 0
), runs AS (
    SELECT run::INTEGER AS run, if(run = 1, names[1], names[-1]) AS file_name FROM usable, range(1, 4) AS numbers(run)
), processed AS (
    SELECT run, $processed_columns FROM ($file_items) JOIN runs USING (file_name)
    QUALIFY row_number() OVER (PARTITION BY run, jobId ORDER BY item_pos) = 1
), loads AS (
    SELECT run AS since, $stored_columns FROM processed WHERE jobId IS NOT NULL
    UNION ALL BY NAME SELECT 0 AS since, * FROM warehouse_jobs
), jobs AS (
    SELECT run, loads.* FROM runs JOIN loads ON since <= run
    QUALIFY row_number() OVER (PARTITION BY run, jobId ORDER BY since DESC) = 1
)
SELECT run, output, seniority, run < 3 AS succeeded, count(*) AS postings,
       avg(keywordMatchScorePercentage) AS avg_match_score
FROM processed, unnest(['parquet', 'csv']) AS copies(output) GROUP BY run, output, seniority
UNION ALL
SELECT run, 'jobs', seniority, run < 3, count(*), avg(keywordMatchScorePercentage) FROM jobs GROUP BY run, seniority
UNION ALL
SELECT run, 'v_daily_summary', seniority, run < 3, count(*), $rounded_mean_score FROM jobs GROUP BY run, seniority
