"""Reusable DataFrame operators that Spark has no single built-in for.

All of them avoid a window over the whole table: work is split into buckets
of a global order (or of event time) so each task sees a bounded slice, and
only small per-bucket summaries cross bucket borders.
"""
