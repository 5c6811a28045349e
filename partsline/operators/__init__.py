"""Relational operators: duplicates, sampling, pivots, counts, graph iterations."""
