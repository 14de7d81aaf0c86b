-- Postings assessed for and matching each skill, per seniority.
SELECT seniority, skill, count(*) AS assessed, count(*) FILTER (list_contains(wanted, skill)) AS "matched",
       "matched" / assessed AS match_share,
       (row_number() OVER (PARTITION BY seniority ORDER BY "matched" DESC, skill))::INTEGER AS position
FROM (
    SELECT seniority, $matched_skills AS wanted, unnest(list_distinct($matched_skills || $unmatched_skills)) AS skill
    FROM warehouse_jobs
)
GROUP BY seniority, skill
