-- Each snapshot's declared items, hits and distinct postings.
SELECT snapshot_id, item_count AS declared_items, count(hit_id) AS rows_before,
       count(DISTINCT [jobId]) FILTER (hit_id IS NOT NULL) AS rows_after, rows_before - rows_after AS removed,
       count(hit_id) - count(jobId) AS null_ids, item_count - rows_before AS missing_items
FROM snapshot_runs FULL JOIN raw_postings USING (snapshot_id) GROUP BY snapshot_id, item_count
