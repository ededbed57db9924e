"""Entry points that take paths, run operators in order, and write tables and reports."""
