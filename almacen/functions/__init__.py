"""Column expressions that parse export text and derive calendar attributes."""
