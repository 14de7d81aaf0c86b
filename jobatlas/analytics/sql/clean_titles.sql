-- Each hit's cleaned title.
SELECT hit_id, $clean_title AS jobTitleClean, jobTitleClean IS DISTINCT FROM jobTitle AS changed FROM raw_postings
