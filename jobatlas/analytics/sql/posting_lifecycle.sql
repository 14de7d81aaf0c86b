-- When each posting was seen and when it disappeared.
$lifecycles
