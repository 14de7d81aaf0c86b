-- Mean score of the processed rows per seniority.
SELECT seniority, avg($finite_score) AS avg_score FROM processed_postings GROUP BY seniority ORDER BY seniority
