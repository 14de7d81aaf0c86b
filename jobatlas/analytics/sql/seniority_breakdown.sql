-- Processed rows per seniority.
SELECT seniority, count(*) AS postings FROM processed_postings GROUP BY seniority ORDER BY postings DESC, seniority
