-- Distinct postings per skill in each of the seven windows that a hit lies in.
SELECT (ingested_at_utc::DATE - days_back::INTEGER)::TIMESTAMP AS window_start,
       window_start + INTERVAL 7 DAY AS window_end, skill, count(DISTINCT jobId) AS postings
FROM raw_postings, unnest(matchedKeywords) AS skills(skill), range(7) AS offsets(days_back)
WHERE jobId IS NOT NULL AND skill <> '' GROUP BY ALL
