-- Each hit's seniority and the field that decided it.
SELECT hit_id, $seniority AS seniority,
       CASE WHEN $title_seniority IS NOT NULL THEN 'title' WHEN $level_seniority IS NOT NULL THEN 'level'
            ELSE 'none' END AS decided_by
FROM raw_postings
