-- The rows that loading the processed batch stores, with the row that each came from.
SELECT $stored_columns, $load_stamp AS loaded_at_utc, row_id FROM ($load_batch)
