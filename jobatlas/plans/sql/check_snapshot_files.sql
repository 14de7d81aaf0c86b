-- Each snapshot file's status, time and item counts.
$file_statuses
