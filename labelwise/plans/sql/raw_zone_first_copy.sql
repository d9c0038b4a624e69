SELECT split, count(*) AS rows, true AS written FROM golden_examples GROUP BY split
