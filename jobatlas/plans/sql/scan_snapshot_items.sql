-- All items of all snapshot files as typed raw postings.
$file_items
