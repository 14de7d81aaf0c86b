-- The fields and JSON types of all items.
WITH fields AS (
    SELECT file_name, ingested_at, unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS kind
    FROM ($file_elements) WHERE json_type(item) = 'OBJECT'
)
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       field IN ('jobId', 'jobTitle', 'companyName', 'location', 'experienceLevel', 'contractType', 'workType', 'sector',
                 'publishedAt', 'keywordMatchScorePercentage', 'matchedKeywords', 'unmatchedKeywords', 'jobUrl',
                 'jobDescription') AS known,
       count(*) AS occurrences, count(DISTINCT file_name) AS files,
       min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM fields GROUP BY ALL
