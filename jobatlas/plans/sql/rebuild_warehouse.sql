-- Each posting's latest hit as a warehouse row.
SELECT $stored_columns, $load_stamp AS loaded_at_utc FROM (SELECT $processed_columns FROM ($latest_hits))
