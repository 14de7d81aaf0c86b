-- Postings, mean score and last load per seniority, largest first.
SELECT (row_number() OVER (ORDER BY count(*) DESC, seniority NULLS LAST))::INTEGER AS position, seniority,
       count(*) AS postings, $rounded_mean_score AS avg_match_score, max(loaded_at_utc) AS last_loaded
FROM warehouse_jobs GROUP BY seniority
