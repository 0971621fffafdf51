"""Whole jobs over a folder of snapshot tables: read, run the operators, optionally write."""
