"""rillet: event-stream analytics on Spark DataFrames.

The same functions serve bounded tables and live streams: raw text lines are
parsed into typed records, assigned to event-time or arrival-time windows,
joined against other streams or dimensions, and aggregated.  Work that depends
on a global arrival order (lateness rules, as-of lookups) is expressed with
bucketed window operators so that no single task ever sees all rows.
"""

from rillet.session import prepare, work_dir

__all__ = ["prepare", "work_dir"]
