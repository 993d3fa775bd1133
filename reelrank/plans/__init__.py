"""Whole jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the delivered tables as
``<name>.parquet``.  The jobs are thin compositions of ``reelrank.operators``
with the parameters a user would pass on the command line.
"""
