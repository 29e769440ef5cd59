"""Batch jobs that write tables.

Each job takes source and target tables, in any combination of Parquet and database tables, and
returns the target read back after the write. Each also has a dry-run wrapper that takes
``(spark, location)``. The wrapper runs the job on the standard tables but writes only to scratch
storage, previewing the result without modifying the location.
"""
