-- Which runs get a snapshot, and how much each snapshot holds.
WITH named AS (
    SELECT snapshot_id, $snapshot_name AS snapshot_name,
           row_number() OVER (PARTITION BY snapshot_name ORDER BY as_of, snapshot_id) = 1 AS written
    FROM (SELECT snapshot_id, ingested_at_utc AS as_of, query.keyword, query.location FROM snapshot_runs)
)
SELECT snapshot_id, snapshot_name, written,
       CASE WHEN written THEN count(hit_id) END AS items_read,
       CASE WHEN written THEN coalesce(sum(length(jobDescription)), 0)::BIGINT END AS description_chars
FROM named LEFT JOIN raw_postings USING (snapshot_id)
GROUP BY snapshot_id, snapshot_name, written
