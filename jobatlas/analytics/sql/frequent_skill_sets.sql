-- Every subset of every posting's skills, kept if 1% of the postings have it.
WITH RECURSIVE postings AS ($catalog_needs), members AS (
    SELECT jobId, unnest(needs) AS skill FROM postings
), subsets(jobId, subset) AS (
    SELECT jobId, [skill] FROM members
    UNION ALL
    SELECT jobId, list_append(subset, skill) FROM subsets JOIN members USING (jobId) WHERE skill > subset[-1]
)
SELECT array_to_string(subset, '|') AS skills, len(subset)::INTEGER AS set_size, count(*) AS postings,
       count(*) / (SELECT count(*) FROM postings) AS support
FROM subsets GROUP BY subset HAVING 100 * count(*) >= (SELECT count(*) FROM postings)
