-- The warehouse after loading the oldest snapshot file again.
WITH processed AS (
    SELECT $processed_columns FROM ($file_items)
    WHERE file_name = (
        SELECT file_name FROM ($parsed_files) WHERE status = 'ok' AND ingested_at IS NOT NULL
        ORDER BY ingested_at, file_name LIMIT 1
    )
    QUALIFY row_number() OVER (PARTITION BY jobId ORDER BY item_pos) = 1
), batch AS (
    SELECT $stored_columns, $reload_stamp AS loaded_at_utc FROM processed WHERE jobId IS NOT NULL
)
$upserted
