-- The processed postings of the newest readable snapshot file.
SELECT $processed_columns FROM ($file_items)
WHERE file_name = (
    SELECT file_name FROM ($parsed_files) WHERE status IN ('ok', 'empty') AND ingested_at IS NOT NULL
    ORDER BY ingested_at DESC, file_name DESC LIMIT 1
)
QUALIFY row_number() OVER (PARTITION BY jobId ORDER BY item_pos) = 1
