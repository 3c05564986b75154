"""kestrel: retail, pricing, text and image analytics as Spark DataFrame jobs.

Every job is a function that takes a SparkSession and the folder holding the
input tables (one Parquet file or directory per table) and returns a
DataFrame.  Jobs that persist results (cleaned tables, fitted models,
prediction histories, stream checkpoints) write them below the session's
checkpoint folder, see :mod:`kestrel.session`.  Every run writes new
folders and never replaces existing output; trained models go to a model
store keyed by their training table and are reused by the scoring jobs.
"""

__all__ = ["session"]
