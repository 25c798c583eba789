"""Table operators: scans, checks, joins and rankings shared by jobs and analyses."""
