-- Each catalog skill's share of each week's new postings.
WITH weeks AS (
    SELECT date_trunc('week', $published)::DATE AS week_start, skill_id, keyword, count(*) AS postings,
           count(*) FILTER ($names_skill) AS "matched", "matched" / postings AS share
    FROM ($first_listings) JOIN ($skills) ON profile = 'catalog'
    WHERE week_start IS NOT NULL GROUP BY week_start, skill_id, keyword
)
SELECT weeks.*, earlier.share AS previous_share
FROM weeks LEFT JOIN weeks earlier ON earlier.skill_id = weeks.skill_id AND earlier.week_start = weeks.week_start - 7
