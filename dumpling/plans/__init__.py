"""End-to-end jobs over the forum tables."""
