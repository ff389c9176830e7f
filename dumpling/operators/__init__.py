"""Reusable DataFrame operators: sampling, key-following joins, sketches."""
