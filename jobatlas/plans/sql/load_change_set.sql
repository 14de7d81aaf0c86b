-- What loading the batch would do to each of its postings, compared cell by cell.
WITH batch AS (
    SELECT row_id, $stored_columns FROM ($load_batch)
), cells AS (
    SELECT batch.jobId, row_id, stored.jobId IS NOT NULL AS is_stored, name, place, to_json(batch) ->> name AS value,
           is_stored AND value IS DISTINCT FROM (to_json(stored) ->> name) AS differs
    FROM batch LEFT JOIN warehouse_jobs stored ON batch.jobId = stored.jobId, unnest([
        'jobTitleClean', 'companyName', 'city', 'seniority', 'contractType', 'workType', 'sector',
        'publishedAt', 'keywordMatchScorePercentage', 'matchedKeywords', 'unmatchedKeywords', 'jobUrl'
    ]) WITH ORDINALITY AS compared(name, place)
)
SELECT jobId, row_id,
       CASE WHEN NOT is_stored THEN 'insert' WHEN bool_or(differs) THEN 'update' ELSE 'unchanged' END AS action,
       coalesce(list(name ORDER BY place) FILTER (differs), []) AS changed_columns,
       coalesce(list(name ORDER BY place) FILTER (differs AND value IS NULL), []) AS erased_columns
FROM cells GROUP BY jobId, row_id, is_stored
