"""Column functions: sample keys, strict integer parsing, tag lists, HTML text."""
