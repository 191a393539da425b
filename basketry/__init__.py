"""basketry: purchase and movie-review analytics as Spark DataFrame operators.

The package turns raw purchase lines and raw review text into per-customer
behaviour metrics and a family of related reports.  Every operator is a
function from DataFrames (or Columns) to a DataFrame (or Column), so Catalyst
sees the whole plan; I/O lives only in ``basketry.sources`` and the path-to-path
jobs in ``basketry.plans``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
