"""Column-expression building blocks (grid geometry, scoring, text)."""
