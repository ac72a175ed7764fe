raw AS (FROM sheet_rows),
$clean
