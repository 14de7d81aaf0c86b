-- Each saved search's results, and those of them that rank beyond its cap.
SELECT search_id, keyword, location, max_items, count(place) AS matches, count(*) FILTER (place > max_items) AS lost
FROM saved_searches
LEFT JOIN (SELECT search_id, row_number() OVER (PARTITION BY search_id) AS place FROM ($search_results)) USING (search_id)
GROUP BY ALL
