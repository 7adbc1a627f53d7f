"""orderlens: retail order, inventory and sales analytics on Apache Spark.

The package turns the data work of a small tailoring and menswear back office
(customers, catalogue, orders, order lines, audit logs and a request log of
changes) into DataFrame jobs that run the same way on a laptop and on a large
cluster.

Layout
------
``sources``    reading and writing the stored tables, the request log and exports
``functions``  column expressions (search, SKU numbering, money and time text)
``operators``  reports, lookups, integrity checks, change batches and generators
``plans``      whole jobs: parameters in, tables read, results written
``streaming``  Structured Streaming versions of the live reports
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
