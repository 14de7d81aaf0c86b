-- Each tracked field's values over time, compared with the value before.
WITH cells AS (
    SELECT jobId, field, to_json(tracked) ->> field AS value
    FROM ($observations), unnest(json_keys(to_json(tracked))) AS fields(field)
    WINDOW in_time AS (PARTITION BY jobId, field ORDER BY seen_at)
    QUALIFY row_number() OVER in_time > 1 AND value IS DISTINCT FROM lag(value) OVER in_time
)
SELECT field, count(*) AS edits, count(DISTINCT jobId) AS postings, count(*) - count(value) AS erased
FROM cells GROUP BY field
