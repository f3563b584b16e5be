"""ledgerline: order-export normalization and sales analytics on Apache Spark.

The package turns a wide customer export (one line per customer, orders packed
into parallel ``;``-separated lists) into six keyed tables, checks their
integrity, and answers sales reports over a stored shop database.  Everything
is expressed with the DataFrame API so Catalyst plans it and the same code
runs on a laptop or a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
