-- Each calendar day's postings per seniority.
WITH seen AS (
    SELECT jobId, ingested_at_utc::DATE AS day, $seniority AS seniority, $finite_score AS score,
           day = min(day) OVER (PARTITION BY jobId) AS is_new
    FROM raw_postings WHERE jobId IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY jobId, day ORDER BY ingested_at_utc DESC, hit_id) = 1
), calendar AS (
    SELECT day, unnest(['junior', 'mid', 'senior', 'unspecified']) AS seniority
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM seen)
)
SELECT day, seniority, count(jobId) AS postings, count(jobId) FILTER (is_new) AS new_postings, avg(score) AS avg_score,
       postings - lag(postings) OVER (PARTITION BY seniority ORDER BY day) AS day_change
FROM calendar LEFT JOIN seen USING (day, seniority) GROUP BY day, seniority
