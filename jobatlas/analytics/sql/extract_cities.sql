-- Each hit's city.
SELECT hit_id, location, $city AS city FROM raw_postings
