"""Reusable DataFrame operators: keys, ranks, joins, checks, scaling, aggregates."""
