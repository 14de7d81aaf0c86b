-- Each posting's observations, cut into versions wherever a tracked value changes.
WITH compared AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY jobId ORDER BY seen_at) AS differs
    FROM ($observations)
), numbered AS (
    SELECT *, (sum(differs::INTEGER) OVER (PARTITION BY jobId ORDER BY seen_at))::INTEGER AS version FROM compared
)
SELECT jobId, version, min(seen_at) AS valid_from,
       lead(min(seen_at)) OVER (PARTITION BY jobId ORDER BY version) AS valid_to,
       count(*) AS observations, unnest(tracked)
FROM numbered GROUP BY jobId, version, tracked
