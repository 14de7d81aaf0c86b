-- Each run's set of postings against the sets of its search's earlier runs.
WITH sets AS (
    SELECT snapshot_id, query, runs.ingested_at_utc, list_distinct(list(jobId)) AS postings
    FROM snapshot_runs runs LEFT JOIN raw_postings USING (snapshot_id) GROUP BY ALL
), compared AS (
    SELECT snapshot_id, postings, lag(snapshot_id) OVER in_turn AS previous_snapshot_id,
           coalesce(lag(postings) OVER in_turn, []) AS previous,
           coalesce(flatten(list(postings) OVER (in_turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), []) AS earlier
    FROM sets WINDOW in_turn AS (PARTITION BY query ORDER BY ingested_at_utc, snapshot_id)
)
SELECT snapshot_id, previous_snapshot_id,
       len([id FOR id IN postings IF NOT list_contains(previous, id)]) AS added,
       len([id FOR id IN previous IF NOT list_contains(postings, id)]) AS dropped,
       len(list_intersect(postings, previous)) AS kept,
       len([id FOR id IN postings IF NOT list_contains(previous, id) AND list_contains(earlier, id)]) AS returned
FROM compared
