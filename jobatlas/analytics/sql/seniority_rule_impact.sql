-- Every rule tried on every current posting.
WITH postings AS (
    SELECT jobId, jobTitle, lower(trim(experienceLevel, $white_space)) AS board_level, $seniority AS old_seniority
    FROM ($latest_hits)
), verdicts AS (
    SELECT rule_set, old_seniority, coalesce(arg_min(seniority, rule_id) FILTER (term <> '' AND CASE applies_to
               WHEN 'title' THEN regexp_matches(replace(lower(jobTitle), lower(term), chr(1)), $lone_mark)
               WHEN 'level' THEN lower(term) = board_level END), 'unspecified') AS new_seniority
    FROM postings, seniority_rules GROUP BY rule_set, jobId, old_seniority
)
SELECT rule_set, old_seniority, new_seniority, count(*) AS postings FROM verdicts GROUP BY ALL
