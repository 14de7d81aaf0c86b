-- The warehouse with applicants and pay, from each posting's first item in its newest file.
WITH chosen AS (
    SELECT jobId, item
    FROM (SELECT file_name, item_pos, jobId FROM ($file_items)) JOIN ($file_elements) USING (file_name, item_pos)
    WHERE jobId IS NOT NULL AND ingested_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY jobId ORDER BY ingested_at DESC, file_name DESC, item_pos) = 1
), found AS (
    SELECT jobId, CASE WHEN json_type(item, '$.pay.currency') = 'VARCHAR' THEN item ->> '$.pay.currency' END AS currency,
           [CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(value AS DOUBLE) % 1 = 0
                 THEN try_cast(value AS BIGINT) END
            FOR value IN json_extract(item, ['$.applicantCount', '$.pay.from', '$.pay.to'])] AS numbers
    FROM chosen
)
SELECT warehouse_jobs.*, numbers[1] AS applicant_count, numbers[2] AS pay_from, numbers[3] AS pay_to,
       currency AS pay_currency
FROM warehouse_jobs LEFT JOIN found USING (jobId)
