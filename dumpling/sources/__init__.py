"""Sources: forum tables, raw XML dump lines and the chunked XML parser."""
