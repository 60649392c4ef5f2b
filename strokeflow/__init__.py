"""strokeflow: Spark jobs for timestamped 2-D pen and pointer data.

The library turns pointer events, posted stroke messages, decoded drawings and
text point logs into curated tables and reports. Every job is a plain function
from DataFrames to a DataFrame, built from the public PySpark API so that
Catalyst plans it and the cluster runs it; Python runs on the workers only where
a job takes user-written code.

Packages:

- ``functions``: column expressions (log-line parsing, time buckets, canvas
  geometry, message validation, word splitting).
- ``operators``: reusable DataFrame operators (row maps, neighbourhood
  expansion, grouped aggregates, ordered per-group scans and limits, stroke
  sessionizing, connected regions, user-code adapters).
- ``sources``: readers and writers (point-log folders, delimited text,
  keyed upsert tables).
- ``plans``: the named jobs and reports over the tables.
- ``streaming``: Structured Streaming versions of the ingest and report jobs.
"""

__version__ = "0.1.0"
