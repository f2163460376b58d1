"""Table-level operators: deduplication, global indexing, one-row statistics,
distance joins and polygon joins."""
