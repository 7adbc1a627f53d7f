"""Whole jobs: each reads the stored tables under a root folder and returns its result.

Job functions take ``(spark, root)`` plus keyword parameters with defaults, so
the same call runs a report from a notebook, a scheduler or the command line.
Jobs that change tables write every new table version to a fresh folder below
the cluster's shared ``spark.checkpoint.dir`` (or an ``out`` folder you pass)
and return a DataFrame read back from what they wrote.
"""
