-- The uncapped results of every saved search.
$search_results
