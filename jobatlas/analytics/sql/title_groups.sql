-- Current postings per cleaned title.
SELECT $clean_title AS jobTitleClean, count(*) AS postings, count(DISTINCT jobTitle) AS spellings,
       count(DISTINCT companyName) AS companies, avg($finite_score) AS avg_score
FROM ($latest_hits) GROUP BY ALL
