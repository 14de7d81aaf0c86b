-- Unusable values per day and text field.
SELECT ingested_at_utc::DATE AS day, field, count(*) AS hits, count(*) - count(value) AS null_values,
       count(*) FILTER (trim(value, $white_space) = '') AS blank_values,
       count(*) FILTER (lower(trim(value, $white_space)) = 'not applicable') AS not_applicable,
       (hits - null_values - blank_values - not_applicable) / hits AS usable_share
FROM raw_postings UNPIVOT INCLUDE NULLS (value FOR field IN (
    jobId, jobTitle, companyName, location, experienceLevel, contractType, workType, sector, publishedAt,
    jobUrl, jobDescription
))
GROUP BY day, field
