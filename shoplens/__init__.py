"""shoplens: retail-operations analytics for a furniture shop, built on PySpark.

The library turns the shop's operational tables (catalogue, customers, staff,
orders, payments, deliveries, restocking) and its raw request logs into
DataFrame jobs: search and reports, table-wide validation and reconciliation,
bulk application of change requests, and Structured Streaming views.

Every operator is a plain function over DataFrames; nothing is collected to the
Spark driver and nothing reads the wall clock: dates such as ``as_of`` are
explicit arguments.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
