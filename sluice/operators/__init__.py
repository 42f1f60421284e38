"""DataFrame operators of a load: marks, conforming, lineage, joins."""
