"""DataFrame-to-DataFrame operators: parsing, filters, aggregates, joins,
rankings, sketches and search."""
