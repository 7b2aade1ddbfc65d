"""gamekeep: turn raw game-catalogue and player-activity tables into clean,
consistently keyed application tables, with PySpark DataFrames only.

Layout
------
- ``functions``: column expressions (name slugs, repeatable UUID keys).
- ``sources``: declared source schemas and readers (Parquet, JDBC).
- ``operators``: table-level building blocks (crosswalks, picks, skew-safe lookups).
- ``plans``: the jobs: refresh of the seven application tables, reports,
  analytics, incremental merges, graph and model jobs.
- ``sinks``: full-refresh writers for Parquet folders and JDBC tables.
- ``streaming``: Structured Streaming versions of the activity jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
