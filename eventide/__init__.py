"""eventide: a Spark-native clickstream engine for online shops.

Raw log records (one JSON object per user action) are decoded, parsed with a
fixed schema, repaired, validated and deduplicated into a typed table of clean
events. Windowed metrics, rankings, sessions, funnels and data-quality reports
are computed from it with built-in DataFrame operations, in batch over tables
and as Structured Streaming queries over the log.

Subpackages:

- ``functions``: column expressions (time parsing, text normalisation, rules).
- ``operators``: DataFrame-to-DataFrame transforms (ingest, metrics, ranking).
- ``sources``: log, archive, commit-log and result-table connectors.
- ``plans``: batch jobs over a folder of tables.
- ``streaming``: streaming jobs over the log.
"""

__version__ = "0.1.0"
