-- The processed postings of every snapshot file.
SELECT file_name, ingested_at, $processed_columns FROM ($file_items)
QUALIFY row_number() OVER (PARTITION BY file_name, jobId ORDER BY item_pos) = 1
