"""DataFrame operators: filters, de-duplication, windows, joins, patterns and requests."""
