-- Five greedy steps, each trying every unknown skill against every posting.
WITH RECURSIVE postings AS (
    SELECT needs FROM ($catalog_needs) WHERE len(needs) > 0
), at_first AS (
    SELECT coalesce(list(keyword), []) AS known FROM skill_profiles WHERE profile = 'default'
), steps(step, skill, known, newly_covered, total_covered) AS (
    SELECT 0, '', known, 0::BIGINT, (SELECT count(*) FROM postings WHERE list_has_all(known, needs)) FROM at_first
    UNION ALL (
        SELECT step + 1, keyword, list_append(known, keyword), count(needs) - total_covered, count(needs)
        FROM steps
        JOIN (SELECT DISTINCT keyword FROM skill_profiles WHERE profile = 'catalog') ON NOT list_contains(known, keyword)
        LEFT JOIN postings ON list_has_all(list_append(known, keyword), needs)
        WHERE step < 5 GROUP BY step, keyword, known, total_covered
        QUALIFY row_number() OVER (ORDER BY count(needs) DESC, keyword) = 1
    )
)
SELECT step, skill, newly_covered, total_covered FROM steps WHERE step > 0
