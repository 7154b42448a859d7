"""Column expressions: ID and text cleaning, age parsing, paths and tags."""
