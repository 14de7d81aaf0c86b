-- Each snapshot's scores under the default and the revised profile.
WITH postings AS ($snapshot_postings), fits AS (
    SELECT hit_id, profile, $match_fields FROM postings JOIN ($skills) ON profile IN ('default', 'revised')
    GROUP BY hit_id, profile
), scores AS (
    SELECT hit_id, max(keywordMatchScorePercentage) FILTER (profile = 'default') AS old_score,
           max(keywordMatchScorePercentage) FILTER (profile = 'revised') AS new_score
    FROM fits GROUP BY hit_id
)
SELECT snapshot_id, count(*) AS postings, avg(old_score) AS avg_default, avg(new_score) AS avg_revised,
       count(*) FILTER (new_score > old_score) AS raised, count(*) FILTER (new_score < old_score) AS lowered
FROM postings LEFT JOIN scores USING (hit_id) GROUP BY snapshot_id
