-- Title words of unspecified postings, with their usual seniority elsewhere.
WITH counts AS (
    SELECT word, seniority, count(DISTINCT jobId) AS uses
    FROM (
        SELECT jobId, $seniority AS seniority, lower(unnest(regexp_extract_all(jobTitle, '[\p{L}\p{N}_]+'))) AS word
        FROM ($latest_hits)
    ) GROUP BY word, seniority
)
SELECT word, sum(uses)::BIGINT AS postings, max(uses) FILTER (seniority = 'unspecified') AS unspecified_postings,
       first(seniority ORDER BY uses DESC, seniority) FILTER (seniority <> 'unspecified') AS usual_seniority
FROM counts GROUP BY word HAVING unspecified_postings > 0
