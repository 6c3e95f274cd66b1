"""DataFrame operators: filters, joins, rollups, table operators."""
