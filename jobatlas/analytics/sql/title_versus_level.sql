-- Current postings by what their title and their level say.
SELECT *, postings / sum(postings) OVER () AS share,
       from_title <> from_level AND 'unspecified' NOT IN (from_title, from_level) AS conflict
FROM (
    SELECT coalesce($title_seniority, 'unspecified') AS from_title,
           coalesce($level_seniority, 'unspecified') AS from_level, count(*) AS postings
    FROM ($latest_hits) GROUP BY ALL
)
