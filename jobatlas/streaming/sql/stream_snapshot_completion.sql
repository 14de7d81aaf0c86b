-- Each snapshot's hits against its envelope.
SELECT snapshot_id, item_count AS declared_items, count(hit_id) AS received_items,
       CASE WHEN item_count IS NULL THEN 'no_envelope' WHEN received_items = item_count THEN 'complete'
            WHEN received_items < item_count THEN 'short' ELSE 'excess' END AS status
FROM snapshot_runs FULL JOIN raw_postings USING (snapshot_id) GROUP BY snapshot_id, item_count
