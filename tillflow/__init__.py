"""tillflow: retail sales and stock replenishment on Apache Spark.

Decodes the till message log, decides baskets against store stock, raises
and fulfils reorders, builds the catalog and store directory from saved
captures and pages, and computes sales velocity, indicators and reorder
points, in batch and as Structured Streaming jobs.
"""

__version__ = "0.1.0"
