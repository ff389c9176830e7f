"""dumpling: turn forum data dumps into analysis-ready Spark tables.

The package reads forum tables (posts, comments, votes, members) and the raw
XML text of dump files, and offers the jobs a data team runs over them:
parallel XML scans with well-formedness checks, reproducible exact samples,
key-following subsets, the enriched question report, audits, sketches,
streaming counters and a distributed workbook sink.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
