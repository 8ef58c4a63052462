"""shipflow: Spark jobs over parcel shipment logs.

The package turns a shipment log (24 text fields per shipment) into a directed,
weighted graph of parties, frequency tables by city and industry, shares of
total, data-quality reports, and incremental or streaming versions of the same
tables.  Every operator is a lazy function from DataFrames to DataFrames built
from Spark's own expressions, so Catalyst plans, prunes and distributes it.

Subpackages:

* ``functions``  column expressions (splitting, strict time parsing, share text)
* ``sources``    reading log text, landed lines and count files; CSV/Parquet sinks
* ``operators``  graph, counts, shares, quality and time-series operators
* ``plans``      end-to-end jobs and upsert stores for incremental batches
* ``streaming``  Structured Streaming versions of landing and counting
"""

from shipflow import schema

__all__ = ["schema"]
