-- One row per fault of an item.
$item_faults
