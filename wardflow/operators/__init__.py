"""Table-level operators: cleaning, publishing, joins, aggregates and checks."""
