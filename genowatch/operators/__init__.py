"""Relational building blocks: column operators, first/last wins, positions, upserts."""
