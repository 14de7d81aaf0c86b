-- Stored postings that have disappeared.
SELECT jobId, jobTitleClean, companyName, city, last_seen, gone_at
FROM warehouse_jobs JOIN ($lifecycles) USING (jobId) WHERE gone_at IS NOT NULL
