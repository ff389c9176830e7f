"""Sinks: the distributed workbook format."""
