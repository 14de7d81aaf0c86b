-- Postings and mean score per snapshot and seniority.
SELECT snapshot_id, seniority, count(*) AS postings, avg($finite_score) AS avg_score,
       (row_number() OVER (PARTITION BY snapshot_id ORDER BY count(*) DESC, seniority))::INTEGER AS position
FROM (SELECT *, $seniority AS seniority FROM ($snapshot_postings)) GROUP BY snapshot_id, seniority
