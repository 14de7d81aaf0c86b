-- The warehouse after loading the processed batch.
WITH batch AS (SELECT $stored_columns, $load_stamp AS loaded_at_utc FROM ($load_batch))
$upserted
