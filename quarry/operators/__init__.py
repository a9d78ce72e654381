"""Reusable relational building blocks: de-duplication, joins, set operations, ranking, catalog work."""
