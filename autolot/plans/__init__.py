"""Entry points: one function per job, each taking ``(spark, root)``.

``root`` is a folder holding the marketplace tables as ``<name>.parquet``.
Each function reads what it needs, applies the operators with the job's
default parameters (overridable by keyword) and returns a lazy DataFrame.
"""
