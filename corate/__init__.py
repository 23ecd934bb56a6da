"""corate: similarity search and collaborative filtering over rating tables, on Spark.

The library is a set of DataFrame -> DataFrame operators (``corate.operators``),
readers and writers (``corate.sources``), column expressions
(``corate.functions``), ready-made jobs over a folder of tables
(``corate.plans``) and change-feed jobs (``corate.streaming``).
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
