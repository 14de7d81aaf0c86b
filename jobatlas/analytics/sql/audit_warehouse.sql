-- The ways in which stored rows break the design.
SELECT jobId, 'null_title' AS problem FROM warehouse_jobs WHERE jobTitleClean IS NULL
UNION ALL SELECT jobId, 'null_city' FROM warehouse_jobs WHERE city IS NULL
UNION ALL SELECT jobId, 'unknown_seniority' FROM warehouse_jobs
          WHERE coalesce(seniority, '') NOT IN ('junior', 'mid', 'senior', 'unspecified')
UNION ALL SELECT jobId, 'score_out_of_range' FROM warehouse_jobs WHERE keywordMatchScorePercentage NOT BETWEEN 0 AND 100
UNION ALL SELECT jobId, 'bad_date' FROM warehouse_jobs WHERE publishedAt IS NOT NULL AND $published IS NULL
UNION ALL SELECT jobId, 'skill_in_both_lists' FROM warehouse_jobs WHERE list_has_any($matched_skills, $unmatched_skills)
