"""Reusable DataFrame operators: conforming rows, joins, aggregations, versions."""
