"""DataFrame -> DataFrame building blocks: projections, joins, deduplication,
quality checks, sketches and graph ranking."""
