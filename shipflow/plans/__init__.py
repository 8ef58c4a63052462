"""End-to-end jobs: read tables under a data folder, run operators, write outputs.

* ``jobs``        one function per job, taking (spark, data folder)
* ``writers``     multi-output jobs that write headerless CSV or Parquet tables
* ``increments``  versioned upsert stores that fold landed batches in exactly once
"""
